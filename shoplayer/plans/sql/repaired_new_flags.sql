-- New-visitor flag repaired per device: '1' only on the device's first day.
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
t AS (SELECT * FROM rec WHERE event_ms IS NOT NULL AND mid IS NOT NULL),
f AS (SELECT mid, min(event_ms) AS first_ms FROM t GROUP BY mid),
fd AS (SELECT t.mid, max(CASE WHEN t.is_new_raw = '1' THEN 1 ELSE 0 END) AS one, any_value(t.day) AS d
       FROM t JOIN f ON t.mid = f.mid AND t.event_ms = f.first_ms GROUP BY t.mid),
fday AS (SELECT mid, CASE WHEN one = 1 THEN d ELSE d - 1 END AS first_day FROM fd)
SELECT t.mid, t.event_ms AS ts, t.is_new_raw,
       CASE WHEN t.is_new_raw = '1' AND t.day <> fday.first_day THEN '0' ELSE t.is_new_raw END AS is_new
FROM t JOIN fday USING (mid)
