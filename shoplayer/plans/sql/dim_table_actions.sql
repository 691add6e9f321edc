-- Create and drop actions from dimension-rule changes.
WITH rc AS (SELECT DISTINCT ON (seq) * FROM rule_changes WHERE source['table'] = 'table_process_dim')
SELECT seq, 1 AS step, 'create' AS action, after['sink_table'] AS sink_table, true AS exists_after FROM rc WHERE op IN ('r', 'c')
UNION ALL SELECT seq, 1, 'drop', before['sink_table'], false FROM rc WHERE op IN ('d', 'u')
UNION ALL SELECT seq, 2, 'create', after['sink_table'], true FROM rc WHERE op = 'u'
