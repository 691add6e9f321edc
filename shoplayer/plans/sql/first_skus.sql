-- The first 100 SKUs by hashed id, as a replay of the log leaves them.
WITH c AS (SELECT seq, ts_ms, op, source['table'] AS table_name, CASE WHEN op = 'd' THEN before ELSE after END AS img
           FROM (SELECT DISTINCT ON (seq) * FROM dim_changes)),
r AS (SELECT *, CASE WHEN table_name = 'base_dic' THEN img['dic_code'] ELSE img['id'] END AS row_id FROM c WHERE img IS NOT NULL),
cells AS (SELECT seq, ts_ms, op, table_name, row_id, unnest(map_keys(img)) AS col, unnest(map_values(img)) AS value FROM r WHERE row_id IS NOT NULL),
ids AS (SELECT row_id, max(seq) FILTER (op = 'd') AS gone, max(seq) AS last FROM r WHERE table_name = 'sku_info' AND row_id IS NOT NULL GROUP BY row_id),
live AS (SELECT * FROM ids WHERE gone IS NULL OR last > gone),
held AS (SELECT row_id, col, max_by(value, seq) AS value FROM cells JOIN live USING (row_id)
         WHERE table_name = 'sku_info' AND op <> 'd' AND value <> '' AND seq > coalesce(gone, -1) GROUP BY ALL)
SELECT md5(row_id) AS row_key, (SELECT value FROM held h WHERE h.row_id = live.row_id AND col = 'sku_name') AS sku_name,
       (SELECT value FROM held h WHERE h.row_id = live.row_id AND col = 'price') AS price,
       (SELECT value FROM held h WHERE h.row_id = live.row_id AND col = 'category3_id') AS category3_id,
       (SELECT count(*) FROM live) AS table_rows
FROM live ORDER BY row_key LIMIT 100
