-- The watermark as a running maximum over all page views, then one count per delay.
WITH r AS (SELECT received_at, line, json_extract_string(line, '$.ts') AS ts FROM (
        SELECT * FROM app_log WHERE CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' END)
      WHERE json_extract_string(line, '$.common.mid') IS NOT NULL AND coalesce(json_type(line, '$.page'), 'NULL') <> 'NULL'
        AND coalesce(json_type(line, '$.start'), 'NULL') = 'NULL' AND regexp_full_match(json_extract_string(line, '$.ts'), '-?[0-9]+')),
e AS (SELECT received_at, CASE WHEN ts::BIGINT < 10000000000 THEN ts::BIGINT * 1000 ELSE ts::BIGINT END AS ms FROM r),
k AS (SELECT received_at, max(max(ms)) OVER (ORDER BY received_at ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS latest FROM e GROUP BY 1),
w AS (SELECT ms - ms % 10000 AS start, latest, delay_s FROM e JOIN k USING (received_at), (SELECT unnest([0, 3, 60, 600, 3600]) AS delay_s))
SELECT strftime(make_timestamp(start * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt, delay_s, count(*) AS page_views,
       count(*) FILTER (start + 10000 <= latest - delay_s * 1000) AS late_views,
       count(DISTINCT start) FILTER (start + 10000 <= latest - delay_s * 1000) AS late_windows
FROM w GROUP BY 1, 2
