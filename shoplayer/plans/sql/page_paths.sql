-- Moves between pages from one window over each session.
WITH v AS (SELECT common.sid AS sid, page.page_id AS page_id, CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END AS ms, min(topic_offset) AS pos
           FROM page_topic WHERE ts IS NOT NULL AND common.sid IS NOT NULL AND page.page_id IS NOT NULL GROUP BY ALL),
s AS (SELECT strftime(make_timestamp(min(ms) OVER (PARTITION BY sid) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt,
             row_number() OVER w AS step, page_id AS source, lead(page_id) OVER w AS target FROM v WINDOW w AS (PARTITION BY sid ORDER BY ms, pos))
SELECT dt, CAST(step AS INTEGER) AS step, source, target, count(*) AS sessions FROM s GROUP BY ALL
