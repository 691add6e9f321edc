-- Typed cart inserts and updates with their day partition.
SELECT seq, TRY_CAST(after['id'] AS BIGINT) AS id, strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       ts_ms, coalesce(TRY_CAST(after['is_ordered'] AS INTEGER), 0) AS is_ordered,
       coalesce(TRY_CAST(after['sku_num'] AS INTEGER), 0) AS sku_num, TRY_CAST(after['create_time'] AS BIGINT) AS create_time,
       after['user_id'] AS user_id, TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, after['sku_name'] AS sku_name,
       TRY_CAST(after['operate_time'] AS BIGINT) AS operate_time
FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
WHERE source['table'] = 'cart_info' AND op IN ('c', 'u') AND after IS NOT NULL
