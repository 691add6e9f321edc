-- The traffic summary from stored page records.
WITH v AS (SELECT topic_offset, common, page, CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END AS ms
           FROM page_topic WHERE page IS NOT NULL AND common.mid IS NOT NULL AND ts IS NOT NULL),
w AS (SELECT *, ms - ms % 10000 AS w, row_number() OVER (
        PARTITION BY common.mid, (make_timestamp(ms * 1000) + INTERVAL 8 HOUR)::DATE ORDER BY ms, topic_offset) = 1 AS first FROM v)
SELECT strftime(make_timestamp(w * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 10000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       common.vc AS vc, common.ch AS ch, common.ar AS ar, common.is_new AS is_new,
       count(*) FILTER (first) AS uv_ct, count(*) FILTER (coalesce(page.last_page_id, '') = '') AS sv_ct, count(*) AS pv_ct,
       CAST(coalesce(sum(page.during_time), 0) AS BIGINT) AS dur_sum
FROM w GROUP BY w, common.vc, common.ch, common.ar, common.is_new
