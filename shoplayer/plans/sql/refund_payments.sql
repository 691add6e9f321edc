-- Refund payments reaching 1602 joined to refunds reaching 0705 and orders reaching 1006.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
dimc AS (SELECT DISTINCT ON (seq) seq, op, after,
                CASE WHEN op = 'd' OR after IS NULL THEN before['dic_code'] ELSE after['dic_code'] END AS code
         FROM dim_changes WHERE source['table'] = 'base_dic'),
del AS (SELECT code, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY code),
live AS (SELECT code, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY code),
nm AS (SELECT code, arg_max(after['dic_name'], seq) AS name, max(seq) AS s FROM dimc
       WHERE op <> 'd' AND after['dic_name'] IS NOT NULL AND after['dic_name'] <> '' GROUP BY code),
dic AS (SELECT live.code, CASE WHEN nm.s > coalesce(del.d, -1) THEN nm.name END AS name
        FROM live LEFT JOIN del USING (code) LEFT JOIN nm USING (code) WHERE live.l > coalesce(del.d, -1)),
p AS (SELECT * FROM db WHERE source['table'] = 'refund_payment' AND op = 'u'
      AND after['refund_status'] = '1602' AND before['refund_status'] IS NOT NULL),
r AS (SELECT * FROM db WHERE source['table'] = 'order_refund_info' AND op = 'u'
      AND after['refund_status'] = '0705' AND before['refund_status'] IS NOT NULL),
o AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND op = 'u'
      AND after['order_status'] = '1006' AND before['order_status'] IS NOT NULL)
SELECT p.after['id'] AS id, r.after['user_id'] AS user_id, p.after['order_id'] AS order_id, p.after['sku_id'] AS sku_id,
       o.after['province_id'] AS province_id, dic.code AS payment_type_code, dic.name AS payment_type_name,
       strftime(make_timestamp(TRY_CAST(p.after['callback_time'] AS BIGINT) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
       p.after['callback_time'] AS callback_time, r.after['refund_num'] AS refund_num,
       TRY_CAST(r.after['refund_amount'] AS DECIMAL(16,2)) AS refund_amount, p.ts_ms AS ts
FROM p JOIN r ON r.after['order_id'] = p.after['order_id'] AND r.after['sku_id'] = p.after['sku_id']
JOIN o ON o.after['id'] = p.after['order_id']
JOIN dic ON dic.code = p.after['payment_type']
