-- Inserts and updates of order_info with key fields of the after image.
SELECT seq, op, ts_ms, after['id'] AS id, after['user_id'] AS user_id, after['province_id'] AS province_id,
       after['order_status'] AS order_status, after['operate_time'] AS operate_time
FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
WHERE source['table'] = 'order_info' AND op IN ('c', 'u')
