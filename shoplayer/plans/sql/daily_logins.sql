-- First login per user and day, returning when the previous login day is 8 or more days earlier.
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
lg AS (SELECT json_extract_string(line, '$.common.uid') AS uid, day, event_ms FROM rec
       WHERE has_page AND NOT has_start AND event_ms IS NOT NULL
         AND json_extract_string(line, '$.common.uid') IS NOT NULL AND json_extract_string(line, '$.common.uid') <> ''
         AND coalesce(json_extract_string(line, '$.page.last_page_id'), '') IN ('', 'login')),
d AS (SELECT uid, day, min(event_ms) AS ts FROM lg GROUP BY uid, day),
w AS (SELECT *, lag(day) OVER (PARTITION BY uid ORDER BY day) AS prev FROM d)
SELECT uid, strftime(day, '%Y-%m-%d') AS login_date, ts,
       CASE WHEN prev IS NOT NULL AND day - prev >= 8 THEN 1 ELSE 0 END AS is_back FROM w
