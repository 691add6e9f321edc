-- Daily first home and detail visits per device, counted per 3-second window.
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
v AS (SELECT mid, day, json_extract_string(line, '$.page.page_id') AS page_id, event_ms FROM rec
      WHERE has_page AND NOT has_start AND mid IS NOT NULL AND event_ms IS NOT NULL),
f AS (SELECT mid, page_id, day, min(event_ms) AS ms FROM v WHERE page_id IN ('home', 'good_detail') GROUP BY ALL),
a AS (SELECT ms - (ms % 3000) AS stt_ms, count(*) FILTER (WHERE page_id = 'home') AS home_uv_ct,
             count(*) FILTER (WHERE page_id = 'good_detail') AS good_detail_uv_ct FROM f GROUP BY 1)
SELECT strftime(make_timestamp(stt_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((stt_ms + 3000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(stt_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, home_uv_ct, good_detail_uv_ct FROM a
