-- Reviews with grade names, paired with every order change within 60 s of the review.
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
rv AS (SELECT * FROM db WHERE source['table'] = 'comment_info' AND after IS NOT NULL),
oc AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND after IS NOT NULL)
SELECT rv.after['id'] AS id, rv.after['order_id'] AS order_id, rv.after['user_id'] AS user_id,
       rv.after['nick_name'] AS nick_name, rv.after['sku_id'] AS sku_id, rv.after['spu_id'] AS spu_id,
       rv.after['appraise'] AS appraise, coalesce(dic.name, 'N/A') AS dic_name, rv.after['comment_txt'] AS comment_txt,
       rv.after['create_time'] AS create_time, rv.op, rv.source['db'] AS db, rv.source['table'] AS "table",
       rv.source['server_id'] AS server_id, rv.ts_ms,
       strftime(make_timestamp(rv.ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       oc.op AS info_op, oc.ts_ms AS info_ts_ms, oc.after['consignee'] AS info_consignee,
       oc.after['order_status'] AS info_order_status, oc.after['province_id'] AS info_province_id
FROM rv LEFT JOIN dic ON dic.code = rv.after['appraise']
JOIN oc ON oc.after['id'] = rv.after['order_id'] AND oc.ts_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000
