-- Devices first seen on a day and those of them active so many days later.
WITH v AS (SELECT topic_offset, common, page, CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END AS ms
           FROM page_topic WHERE page IS NOT NULL AND common.mid IS NOT NULL AND ts IS NOT NULL),
days AS (SELECT DISTINCT common.mid AS mid, (make_timestamp(ms * 1000) + INTERVAL 8 HOUR)::DATE AS d FROM v),
firsts AS (SELECT common.mid AS mid, (make_timestamp(min(ms) * 1000) + INTERVAL 8 HOUR)::DATE AS f FROM v WHERE common.is_new = '1' GROUP BY 1),
sizes AS (SELECT f, count(*) AS n FROM firsts GROUP BY f)
SELECT strftime(f, '%Y-%m-%d') AS first_day, CAST(d - f AS INT) AS day_no, n AS cohort_size, count(*) AS active_devices, count(*) / n AS retention
FROM firsts JOIN days USING (mid) JOIN sizes USING (f) WHERE d >= f GROUP BY f, d, n
