-- Cart lake rows: per id and day, each column its newest non-null value by ts_ms, then seq.
WITH c AS (SELECT seq, TRY_CAST(after['id'] AS BIGINT) AS id, strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       ts_ms, coalesce(TRY_CAST(after['is_ordered'] AS INTEGER), 0) AS is_ordered,
       coalesce(TRY_CAST(after['sku_num'] AS INTEGER), 0) AS sku_num, TRY_CAST(after['create_time'] AS BIGINT) AS create_time,
       after['user_id'] AS user_id, TRY_CAST(after['sku_id'] AS BIGINT) AS sku_id, after['sku_name'] AS sku_name,
       TRY_CAST(after['operate_time'] AS BIGINT) AS operate_time
FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
WHERE source['table'] = 'cart_info' AND op IN ('c', 'u') AND after IS NOT NULL)
SELECT id, ds, max(ts_ms) AS ts_ms,
       arg_max(is_ordered, (ts_ms, seq)) FILTER (WHERE is_ordered IS NOT NULL) AS is_ordered,
       arg_max(sku_num, (ts_ms, seq)) FILTER (WHERE sku_num IS NOT NULL) AS sku_num,
       arg_max(create_time, (ts_ms, seq)) FILTER (WHERE create_time IS NOT NULL) AS create_time,
       arg_max(user_id, (ts_ms, seq)) FILTER (WHERE user_id IS NOT NULL) AS user_id,
       arg_max(sku_id, (ts_ms, seq)) FILTER (WHERE sku_id IS NOT NULL) AS sku_id,
       arg_max(sku_name, (ts_ms, seq)) FILTER (WHERE sku_name IS NOT NULL) AS sku_name,
       arg_max(operate_time, (ts_ms, seq)) FILTER (WHERE operate_time IS NOT NULL) AS operate_time
FROM c GROUP BY id, ds
