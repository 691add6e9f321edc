-- First successful payments of each user and day, per 10-second window.
WITH p AS (SELECT after['user_id'] AS u, ts_ms, (make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR)::DATE AS d
           FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
           WHERE source['table'] = 'payment_info' AND op = 'u' AND after['payment_status'] = '1602'
             AND before['payment_status'] IS NOT NULL AND after['user_id'] IS NOT NULL),
daily AS (SELECT u, d, min(ts_ms) AS ts FROM p GROUP BY u, d),
flagged AS (SELECT ts - ts % 10000 AS w, NOT EXISTS (SELECT 1 FROM daily e WHERE e.u = daily.u AND e.d < daily.d) AS is_new FROM daily)
SELECT strftime(make_timestamp(w * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((w + 10000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(w * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
       count(*) AS payment_suc_unique_user_count, count(*) FILTER (is_new) AS payment_suc_new_user_count
FROM flagged GROUP BY w
