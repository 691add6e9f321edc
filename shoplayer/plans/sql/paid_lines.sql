-- Order lines paired with payments reaching 1602 within [pay - 30 min, pay + 5 s], with the payment type name.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
lines AS (SELECT * FROM db WHERE source['table'] = 'order_detail' AND after IS NOT NULL),
orders AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL),
act AS (SELECT * FROM db WHERE source['table'] = 'order_detail_activity' AND op = 'c' AND after IS NOT NULL),
cpn AS (SELECT * FROM db WHERE source['table'] = 'order_detail_coupon' AND op = 'c' AND after IS NOT NULL),
j AS (
  SELECT l.after['id'] AS id, l.after['order_id'] AS order_id, o.after['user_id'] AS user_id,
         l.after['sku_id'] AS sku_id, l.after['sku_name'] AS sku_name, o.after['province_id'] AS province_id,
         a.after['activity_id'] AS activity_id, a.after['activity_rule_id'] AS activity_rule_id,
         c.after['coupon_id'] AS coupon_id, l.after['sku_num'] AS sku_num,
         CAST(TRY_CAST(l.after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(l.after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS split_original_amount,
         TRY_CAST(l.after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
         TRY_CAST(l.after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
         TRY_CAST(l.after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount, l.ts_ms
  FROM lines l JOIN orders o ON l.after['order_id'] = o.after['id']
  LEFT JOIN act a ON a.after['order_detail_id'] = l.after['id']
  LEFT JOIN cpn c ON c.after['order_detail_id'] = l.after['id']),
dimc AS (SELECT DISTINCT ON (seq) seq, op, after,
                CASE WHEN op = 'd' OR after IS NULL THEN before['dic_code'] ELSE after['dic_code'] END AS code
         FROM dim_changes WHERE source['table'] = 'base_dic'),
del AS (SELECT code, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY code),
live AS (SELECT code, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY code),
nm AS (SELECT code, arg_max(after['dic_name'], seq) AS name, max(seq) AS s FROM dimc
       WHERE op <> 'd' AND after['dic_name'] IS NOT NULL AND after['dic_name'] <> '' GROUP BY code),
dic AS (SELECT live.code, CASE WHEN nm.s > coalesce(del.d, -1) THEN nm.name END AS name
        FROM live LEFT JOIN del USING (code) LEFT JOIN nm USING (code) WHERE live.l > coalesce(del.d, -1)),
pays AS (SELECT * FROM db WHERE source['table'] = 'payment_info' AND op = 'u'
         AND after['payment_status'] = '1602' AND before['payment_status'] IS NOT NULL)
SELECT j.id AS order_detail_id, j.order_id, j.user_id, j.sku_id, j.sku_name, j.province_id, j.activity_id,
       j.activity_rule_id, j.coupon_id, dic.code AS payment_type_code, dic.name AS payment_type_name,
       p.after['callback_time'] AS callback_time, j.sku_num, j.split_original_amount, j.split_activity_amount,
       j.split_coupon_amount, j.split_total_amount, j.split_total_amount AS split_payment_amount, p.ts_ms
FROM j JOIN pays p ON p.after['order_id'] = j.order_id AND j.ts_ms BETWEEN p.ts_ms - 1800000 AND p.ts_ms + 5000
JOIN dic ON dic.code = p.after['payment_type']
