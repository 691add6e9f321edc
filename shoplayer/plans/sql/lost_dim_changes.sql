-- Cells in which the second snapshot and the rows built before it differ.
WITH c AS (SELECT seq, ts_ms, op, source['table'] AS table_name, CASE WHEN op = 'd' THEN before ELSE after END AS img
           FROM (SELECT DISTINCT ON (seq) * FROM dim_history)),
r AS (SELECT *, CASE WHEN table_name = 'base_dic' THEN img['dic_code'] ELSE img['id'] END AS row_id FROM c WHERE img IS NOT NULL),
cells AS (SELECT seq, ts_ms, op, table_name, row_id, unnest(map_keys(img)) AS col, unnest(map_values(img)) AS value FROM r WHERE row_id IS NOT NULL),
gone AS (SELECT table_name, row_id, max(seq) FILTER (op = 'd') AS gone, max(seq) AS last FROM r WHERE row_id IS NOT NULL AND ts_ms < 1772985600000 GROUP BY ALL),
built AS (SELECT table_name, row_id, col, max_by(value, seq) AS value FROM cells JOIN gone USING (table_name, row_id)
          WHERE ts_ms < 1772985600000 AND op <> 'd' AND value <> '' AND seq > coalesce(gone, -1) GROUP BY ALL),
last_read AS (SELECT table_name, row_id, max(seq) AS seq FROM r WHERE row_id IS NOT NULL AND op = 'r' AND ts_ms >= 1772985600000 GROUP BY ALL),
taken AS (SELECT table_name, row_id, col, value FROM cells JOIN last_read USING (table_name, row_id, seq) WHERE value <> ''),
both_sides AS (SELECT table_name, row_id, col, b.value AS built_value, t.value AS snapshot_value
          FROM built b FULL JOIN taken t USING (table_name, row_id, col)),
flags AS (SELECT *, (table_name, row_id) IN (SELECT (table_name, row_id) FROM gone WHERE gone IS NULL OR last > gone) AS is_built,
                 (table_name, row_id) IN (SELECT (table_name, row_id) FROM last_read) AS is_taken FROM both_sides)
SELECT table_name, row_id, col, CASE WHEN NOT is_built THEN 'missing' WHEN NOT is_taken THEN 'stale' ELSE 'changed' END AS drift, built_value, snapshot_value
FROM flags WHERE table_name IN (SELECT table_name FROM last_read) AND built_value IS DISTINCT FROM snapshot_value
  AND (snapshot_value IS NOT NULL OR NOT is_taken)
