-- Latest order-line rows of orders moved from 1001 to 1003, with the cancel time.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
lines AS (SELECT * FROM db WHERE source['table'] = 'order_detail' AND after IS NOT NULL),
orders AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL),
act AS (SELECT * FROM db WHERE source['table'] = 'order_detail_activity' AND op = 'c' AND after IS NOT NULL),
cpn AS (SELECT * FROM db WHERE source['table'] = 'order_detail_coupon' AND op = 'c' AND after IS NOT NULL),
j AS (
  SELECT l.after['id'] AS id, l.after['order_id'] AS order_id, o.after['user_id'] AS user_id,
         l.after['sku_id'] AS sku_id, l.after['sku_name'] AS sku_name, o.after['province_id'] AS province_id,
         a.after['activity_id'] AS activity_id, a.after['activity_rule_id'] AS activity_rule_id,
         c.after['coupon_id'] AS coupon_id,
         strftime(make_timestamp(TRY_CAST(l.after['create_time'] AS BIGINT) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
         l.after['sku_num'] AS sku_num,
         CAST(TRY_CAST(l.after['sku_num'] AS DECIMAL(16,2)) * TRY_CAST(l.after['order_price'] AS DECIMAL(16,2)) AS DECIMAL(16,2)) AS split_original_amount,
         TRY_CAST(l.after['split_activity_amount'] AS DECIMAL(16,2)) AS split_activity_amount,
         TRY_CAST(l.after['split_coupon_amount'] AS DECIMAL(16,2)) AS split_coupon_amount,
         TRY_CAST(l.after['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount, l.seq
  FROM lines l JOIN orders o ON l.after['order_id'] = o.after['id']
  LEFT JOIN act a ON a.after['order_detail_id'] = l.after['id']
  LEFT JOIN cpn c ON c.after['order_detail_id'] = l.after['id']),
latest AS (SELECT * FROM j WHERE seq = (SELECT max(seq) FROM j j2 WHERE j2.id = j.id)),
cancels AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND op = 'u'
            AND before['order_status'] = '1001' AND after['order_status'] = '1003')
SELECT x.id, x.order_id, x.user_id, x.sku_id, x.sku_name, x.province_id, x.activity_id, x.activity_rule_id,
       x.coupon_id, x.date_id, k.after['operate_time'] AS cancel_time, x.sku_num, x.split_original_amount,
       x.split_activity_amount, x.split_coupon_amount, x.split_total_amount, k.ts_ms
FROM latest x JOIN cancels k ON k.after['id'] = x.order_id
