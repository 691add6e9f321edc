-- Reviews with the grade name from the current dictionary; unknown grades drop.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
dimc AS (SELECT DISTINCT ON (seq) seq, op, after,
                CASE WHEN op = 'd' OR after IS NULL THEN before['dic_code'] ELSE after['dic_code'] END AS code
         FROM dim_changes WHERE source['table'] = 'base_dic'),
del AS (SELECT code, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY code),
live AS (SELECT code, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY code),
nm AS (SELECT code, arg_max(after['dic_name'], seq) AS name, max(seq) AS s FROM dimc
       WHERE op <> 'd' AND after['dic_name'] IS NOT NULL AND after['dic_name'] <> '' GROUP BY code),
dic AS (SELECT live.code, CASE WHEN nm.s > coalesce(del.d, -1) THEN nm.name END AS name
        FROM live LEFT JOIN del USING (code) LEFT JOIN nm USING (code) WHERE live.l > coalesce(del.d, -1))
SELECT c.after['id'] AS id, c.after['user_id'] AS user_id, c.after['sku_id'] AS sku_id, c.after['appraise'] AS appraise,
       dic.name AS appraise_name, c.after['comment_txt'] AS comment_txt, c.ts_ms
FROM db c JOIN dic ON dic.code = c.after['appraise']
WHERE c.source['table'] = 'comment_info' AND c.after IS NOT NULL
