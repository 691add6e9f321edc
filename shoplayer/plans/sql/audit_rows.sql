-- One audit row per primary key and change time; the highest seq wins.
WITH c AS (SELECT coalesce(after['id'], before['id']) AS pk, * FROM (SELECT DISTINCT ON (seq) * FROM db_changes)),
k AS (SELECT pk || '_' || CAST(ts_ms AS VARCHAR) AS id, seq,
             CASE op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END AS op,
             source['db'] AS db_name, source['table'] AS t_name, ts_ms AS ts,
             CAST(to_json(before) AS VARCHAR) AS log_before, CAST(to_json(after) AS VARCHAR) AS log_after
      FROM c WHERE pk IS NOT NULL)
SELECT id, arg_max(op, seq) AS op, arg_max(db_name, seq) AS db_name, arg_max(t_name, seq) AS t_name,
       arg_max(ts, seq) AS ts, arg_max_null(log_before, seq) AS log_before, arg_max_null(log_after, seq) AS log_after
FROM k GROUP BY id
