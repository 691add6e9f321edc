-- Signed line versions: each version +1 at its time, and its predecessor -1 (negated) at the old time.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
orders AS (SELECT DISTINCT after['id'] AS order_id FROM db WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL),
v AS (
  SELECT after['id'] AS id, after['order_id'] AS order_id, ts_ms, seq,
         CAST(TRY_CAST(after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS a1,
         TRY_CAST(after['split_activity_amount'] AS DECIMAL(16,2)) AS a2,
         TRY_CAST(after['split_coupon_amount'] AS DECIMAL(16,2)) AS a3,
         TRY_CAST(after['split_total_amount'] AS DECIMAL(16,2)) AS a4
  FROM db WHERE source['table'] = 'order_detail' AND after IS NOT NULL AND after['order_id'] IN (SELECT order_id FROM orders)),
n AS (SELECT *, lead(seq) OVER (PARTITION BY id ORDER BY seq) AS next_seq FROM v)
SELECT id, order_id, 1 AS sign, ts_ms, a1 AS split_original_amount, a2 AS split_activity_amount,
       a3 AS split_coupon_amount, a4 AS split_total_amount, seq AS version_seq FROM n
UNION ALL
SELECT id, order_id, -1, ts_ms, -a1, -a2, -a3, -a4, seq FROM n WHERE next_seq IS NOT NULL
