-- Every version of a dimension row: for each change, the row's cells as a replay up to it leaves them.
WITH c AS (SELECT seq, ts_ms, op, source['table'] AS table_name, CASE WHEN op = 'd' THEN before ELSE after END AS img
           FROM (SELECT DISTINCT ON (seq) * FROM dim_history)),
r AS (SELECT *, CASE WHEN table_name = 'base_dic' THEN img['dic_code'] ELSE img['id'] END AS row_id FROM c WHERE img IS NOT NULL),
cells AS (SELECT seq, ts_ms, op, table_name, row_id, unnest(map_keys(img)) AS col, unnest(map_values(img)) AS value FROM r WHERE row_id IS NOT NULL),
state AS (SELECT r.table_name, r.row_id, r.seq, r.ts_ms, r.op,
                 (SELECT max(d.seq) FROM r d WHERE d.table_name = r.table_name AND d.row_id = r.row_id AND d.op = 'd' AND d.seq <= r.seq) AS gone
          FROM r WHERE row_id IS NOT NULL),
held AS (SELECT s.table_name, s.row_id, s.seq, c.col, max_by(c.value, c.seq) AS value
         FROM state s JOIN cells c ON c.table_name = s.table_name AND c.row_id = s.row_id AND c.seq <= s.seq AND c.seq > coalesce(s.gone, -1)
              AND c.op <> 'd' AND c.value <> '' GROUP BY ALL),
whole AS (SELECT s.*, coalesce(m.cells, MAP {}) AS cells FROM state s LEFT JOIN (
            SELECT table_name, row_id, seq, map_from_entries(list((col, value) ORDER BY col)) AS cells FROM held GROUP BY ALL) m
          ON m.table_name = s.table_name AND m.row_id = s.row_id AND m.seq = s.seq),
turns AS (SELECT *, lag(op) OVER k AS prior_op, lag(cells) OVER k AS prior FROM whole WINDOW k AS (PARTITION BY table_name, row_id ORDER BY seq)),
kept AS (SELECT *, lead(ts_ms) OVER (PARTITION BY table_name, row_id ORDER BY seq) AS valid_to FROM turns
         WHERE op = 'd' OR prior_op IS NULL OR prior_op = 'd' OR prior IS DISTINCT FROM cells)
SELECT table_name, row_id, seq AS version_seq, ts_ms AS valid_from, valid_to, cells FROM kept WHERE op <> 'd'
