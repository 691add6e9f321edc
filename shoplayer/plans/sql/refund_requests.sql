-- Refund requests joined to the order's move to 1005, with refund type and reason names.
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
r AS (SELECT * FROM db WHERE source['table'] = 'order_refund_info' AND op = 'c' AND after IS NOT NULL),
o AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND op = 'u'
      AND after['order_status'] = '1005' AND before['order_status'] IS NOT NULL)
SELECT r.after['id'] AS id, r.after['user_id'] AS user_id, r.after['order_id'] AS order_id, r.after['sku_id'] AS sku_id,
       o.after['province_id'] AS province_id,
       strftime(make_timestamp(TRY_CAST(r.after['create_time'] AS BIGINT) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS date_id,
       r.after['create_time'] AS create_time, t.code AS refund_type_code, t.name AS refund_type_name,
       x.code AS refund_reason_type_code, x.name AS refund_reason_type_name,
       r.after['refund_reason_txt'] AS refund_reason_txt, r.after['refund_num'] AS refund_num,
       TRY_CAST(r.after['refund_amount'] AS DECIMAL(16,2)) AS refund_amount, r.ts_ms
FROM r JOIN o ON o.after['id'] = r.after['order_id']
JOIN dic t ON t.code = r.after['refund_type']
JOIN dic x ON x.code = r.after['refund_reason_type']
