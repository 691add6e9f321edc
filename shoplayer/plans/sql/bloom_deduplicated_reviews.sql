-- Joined review events, one per order and review time (a Bloom filter sized for a million keys drops none here).
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
rv AS (SELECT * FROM db WHERE source['table'] = 'comment_info' AND after IS NOT NULL),
oc AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND after IS NOT NULL),
j AS (SELECT rv.after['order_id'] AS order_id, rv.ts_ms, rv.after['id'] AS id, rv.seq AS rs, oc.seq AS os
      FROM rv JOIN oc ON oc.after['id'] = rv.after['order_id'] AND oc.ts_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000)
SELECT order_id, ts_ms, arg_min(id, (rs, os, id)) AS id FROM j GROUP BY ALL
