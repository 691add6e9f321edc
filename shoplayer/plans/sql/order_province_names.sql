-- Each inserted order with its province name, '' when unknown.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
dimc AS (SELECT DISTINCT ON (seq) seq, op, after,
                CASE WHEN op = 'd' OR after IS NULL THEN before['id'] ELSE after['id'] END AS id
         FROM dim_changes WHERE source['table'] = 'base_province'),
del AS (SELECT id, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY id),
live AS (SELECT id, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY id),
nm AS (SELECT id, arg_max(after['name'], seq) AS name, max(seq) AS s FROM dimc
       WHERE op <> 'd' AND after['name'] IS NOT NULL AND after['name'] <> '' GROUP BY id),
prov AS (SELECT live.id, CASE WHEN nm.s > coalesce(del.d, -1) THEN nm.name END AS name
         FROM live LEFT JOIN del USING (id) LEFT JOIN nm USING (id) WHERE live.l > coalesce(del.d, -1))
SELECT o.after['id'] AS order_id, o.after['province_id'] AS province_id, coalesce(prov.name, '') AS province_name
FROM db o LEFT JOIN prov ON prov.id = o.after['province_id']
WHERE o.source['table'] = 'order_info' AND o.op = 'c' AND o.after IS NOT NULL
