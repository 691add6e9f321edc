-- Current product hierarchy per SKU from the dimension change log.
WITH dimc AS (SELECT DISTINCT ON (seq) seq, op, after, source['table'] AS t,
                CASE WHEN op = 'd' OR after IS NULL THEN before['id'] ELSE after['id'] END AS id FROM dim_changes),
del AS (SELECT t, id, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY ALL),
live AS (SELECT t, id, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY ALL),
rws AS (SELECT live.t, live.id, coalesce(del.d, -1) AS d FROM live LEFT JOIN del USING (t, id) WHERE live.l > coalesce(del.d, -1)),
ent AS (SELECT t, id, seq, unnest(map_entries(after)) AS e FROM dimc WHERE op <> 'd' AND after IS NOT NULL),
cells AS (SELECT t, id, e.key AS col, arg_max(e.value, seq) AS v, max(seq) AS s FROM ent
          WHERE e.value IS NOT NULL AND e.value <> '' GROUP BY ALL),
cur AS (SELECT r.t, r.id, c.col, CASE WHEN c.s > r.d THEN c.v END AS v FROM rws r LEFT JOIN cells c USING (t, id)),
sku AS (SELECT id, max(v) FILTER (WHERE col = 'sku_name') AS sku_name, max(v) FILTER (WHERE col = 'spu_id') AS spu_id,
               max(v) FILTER (WHERE col = 'tm_id') AS tm_id, max(v) FILTER (WHERE col = 'category3_id') AS category3_id
        FROM cur WHERE t = 'sku_info' GROUP BY id),
spu AS (SELECT id, max(v) FILTER (WHERE col = 'spu_name') AS spu_name FROM cur WHERE t = 'spu_info' GROUP BY id),
tm AS (SELECT id, max(v) FILTER (WHERE col = 'tm_name') AS tm_name FROM cur WHERE t = 'base_trademark' GROUP BY id),
c3 AS (SELECT id, max(v) FILTER (WHERE col = 'name') AS name, max(v) FILTER (WHERE col = 'category2_id') AS category2_id
       FROM cur WHERE t = 'base_category3' GROUP BY id),
c2 AS (SELECT id, max(v) FILTER (WHERE col = 'name') AS name, max(v) FILTER (WHERE col = 'category1_id') AS category1_id
       FROM cur WHERE t = 'base_category2' GROUP BY id),
c1 AS (SELECT id, max(v) FILTER (WHERE col = 'name') AS name FROM cur WHERE t = 'base_category1' GROUP BY id),
h AS (SELECT sku.id AS sku_id, sku.sku_name, sku.spu_id, spu.spu_name, sku.tm_id, tm.tm_name, sku.category3_id,
             c3.name AS category3_name, c3.category2_id, c2.name AS category2_name, c2.category1_id, c1.name AS category1_name
      FROM sku LEFT JOIN spu ON spu.id = sku.spu_id LEFT JOIN tm ON tm.id = sku.tm_id
      LEFT JOIN c3 ON c3.id = sku.category3_id LEFT JOIN c2 ON c2.id = c3.category2_id
      LEFT JOIN c1 ON c1.id = c2.category1_id)
SELECT * FROM h
