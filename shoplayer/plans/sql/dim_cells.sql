-- Remaining cells of every dimension table after applying routed changes.
WITH rc AS (SELECT DISTINCT ON (seq) * FROM rule_changes
       WHERE source['table'] IN ('table_process_dim', 'table_process_dwd')),
ev AS (
  SELECT seq, CASE WHEN source['table'] = 'table_process_dim' THEN 'dim' ELSE 'dwd' END AS kind,
         CASE WHEN op = 'd' THEN before ELSE after END AS img, op = 'd' AS gone, after FROM rc
  UNION ALL
  SELECT seq, CASE WHEN source['table'] = 'table_process_dim' THEN 'dim' ELSE 'dwd' END, before, true, after FROM rc
  WHERE op = 'u' AND before IS NOT NULL AND (before['source_table'] IS DISTINCT FROM after['source_table']
        OR (source['table'] = 'table_process_dwd' AND before['source_type'] IS DISTINCT FROM after['source_type']))),
k AS (SELECT seq, kind, img['source_table'] AS source_table,
             CASE WHEN kind = 'dwd' THEN img['source_type'] END AS source_type, gone, after FROM ev),
w AS (SELECT kind, source_table, source_type, arg_max(gone, seq) AS gone, arg_max(after, seq) AS after
      FROM k GROUP BY ALL),
rules AS (SELECT kind, source_table, source_type, after['sink_table'] AS sink_table, after['sink_columns'] AS sink_columns,
                 after['sink_family'] AS sink_family, CASE WHEN kind = 'dim' THEN after['sink_row_key'] END AS sink_row_key
          FROM w WHERE NOT gone),
chg AS (SELECT DISTINCT ON (source['server_id'], seq) * FROM (SELECT * FROM db_changes UNION ALL SELECT * FROM dim_changes)),
routed AS (
  SELECT c.source['server_id'] AS server_id, c.seq, c.op, r.sink_table,
         (CASE WHEN c.op = 'd' OR c.after IS NULL OR cardinality(c.after) = 0 THEN c.before ELSE c.after END)[r.sink_row_key] AS row_key,
         CASE WHEN r.sink_columns IS NULL THEN (CASE WHEN c.op = 'd' OR c.after IS NULL OR cardinality(c.after) = 0 THEN c.before ELSE c.after END)
              ELSE map_from_entries(list_filter(map_entries(CASE WHEN c.op = 'd' OR c.after IS NULL OR cardinality(c.after) = 0 THEN c.before ELSE c.after END),
                   lambda x: list_contains(list_transform(string_split(r.sink_columns, ','), lambda s: trim(s)), x.key))) END AS cells
  FROM chg c JOIN rules r ON r.kind = 'dim' AND r.source_table = c.source['table']),
del AS (SELECT sink_table, row_key, max(seq) AS d FROM routed WHERE op = 'd' GROUP BY ALL),
ent AS (SELECT sink_table, row_key, seq, unnest(map_entries(cells)) AS e FROM routed WHERE op <> 'd'),
cw AS (SELECT sink_table, row_key, e.key AS col, arg_max(e.value, seq) AS value, max(seq) AS s FROM ent
       WHERE e.value IS NOT NULL AND e.value <> '' GROUP BY ALL),
cells AS (SELECT cw.sink_table, cw.row_key, cw.col, cw.value FROM cw LEFT JOIN del USING (sink_table, row_key)
          WHERE cw.s > coalesce(del.d, -1))
SELECT * FROM cells
