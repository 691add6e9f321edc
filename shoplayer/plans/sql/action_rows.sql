-- One row per action element of non-start records, with the action's own time.
WITH l AS (SELECT row_number() OVER () AS rid, file_name, received_at, line FROM app_log WHERE line IS NOT NULL),
p AS (SELECT *, coalesce(CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END, false) AS clean FROM l),
r AS (
  SELECT *,
         CASE WHEN clean THEN json_extract_string(line, '$.common.mid') END AS mid,
         CASE WHEN clean AND json_type(line, '$.ts') IN ('UBIGINT', 'BIGINT')
                THEN TRY_CAST(json_extract_string(line, '$.ts') AS BIGINT)
              WHEN clean AND json_type(line, '$.ts') = 'VARCHAR'
                   AND regexp_full_match(json_extract_string(line, '$.ts'), '-?[0-9]+')
                THEN TRY_CAST(json_extract_string(line, '$.ts') AS BIGINT) END AS ts_int
  FROM p),
e AS (
  SELECT *, CASE WHEN ts_int < 10000000000 THEN ts_int * 1000 ELSE ts_int END AS event_ms,
         CAST(make_timestamp((CASE WHEN ts_int < 10000000000 THEN ts_int * 1000 ELSE ts_int END) * 1000)
              + INTERVAL 8 HOUR AS DATE) AS day,
         json_extract_string(line, '$.common.is_new') AS is_new_raw,
         json_extract(line, '$.page') AS page, json_extract(line, '$.start') AS start, json_extract(line, '$.err') AS err
  FROM r),
rec AS (
  SELECT *, page IS NOT NULL AND json_type(page) <> 'NULL' AS has_page,
         start IS NOT NULL AND json_type(start) <> 'NULL' AS has_start,
         err IS NOT NULL AND json_type(err) <> 'NULL' AS has_err
  FROM e WHERE clean),
d AS (SELECT mid, json_extract_string(line, '$.page.page_id') AS page_id,
             unnest(CAST(json_extract(line, '$.actions') AS JSON[])) AS x
      FROM rec WHERE NOT has_start AND json_type(line, '$.actions') = 'ARRAY')
SELECT mid, page_id, json_extract_string(x, '$.action_id') AS action_id, json_extract_string(x, '$.item') AS item,
       json_extract_string(x, '$.item_type') AS item_type, json_extract_string(x, '$.ts') AS action_ts FROM d
