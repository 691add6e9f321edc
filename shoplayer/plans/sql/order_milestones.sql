-- Orders with their newest fields and the first time of each status change.
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
           WHERE source['table'] = 'order_info' AND op <> 'd' AND after IS NOT NULL AND after['id'] IS NOT NULL),
reached AS (SELECT after['id'] AS order_id, after['order_status'] AS status, min(ts_ms) AS first_ms FROM c
            WHERE op IN ('c', 'u') AND before['order_status'] IS DISTINCT FROM after['order_status'] GROUP BY ALL),
newest AS (SELECT DISTINCT ON (after['id']) after AS a FROM c ORDER BY after['id'], seq DESC)
SELECT a['id'] AS order_id, a['user_id'] AS user_id, a['province_id'] AS province_id, a['order_status'] AS order_status,
       TRY_CAST(a['total_amount'] AS DECIMAL(16,2)) AS total_amount, TRY_CAST(a['create_time'] AS BIGINT) AS placed_ms,
       (SELECT first_ms FROM reached r WHERE r.order_id = a['id'] AND status = '1002') AS paid_ms,
       (SELECT first_ms FROM reached r WHERE r.order_id = a['id'] AND status = '1003') AS cancelled_ms,
       (SELECT first_ms FROM reached r WHERE r.order_id = a['id'] AND status = '1004') AS finished_ms,
       (SELECT first_ms FROM reached r WHERE r.order_id = a['id'] AND status = '1005') AS refund_requested_ms,
       (SELECT first_ms FROM reached r WHERE r.order_id = a['id'] AND status = '1006') AS refunded_ms
FROM newest
