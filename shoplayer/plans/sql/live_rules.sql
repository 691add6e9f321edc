-- Live routing rules after folding the rule change log.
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
          FROM w WHERE NOT gone)
SELECT * FROM rules
