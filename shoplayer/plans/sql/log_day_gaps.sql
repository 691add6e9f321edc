-- Days from 20260225 to 20260320 with no log line received (UTC+08:00).
WITH d AS (SELECT CAST(strftime(x, '%Y%m%d') AS INTEGER) AS day
           FROM generate_series(DATE '2026-02-25', DATE '2026-03-20', INTERVAL 1 DAY) t(x)),
p AS (SELECT DISTINCT CAST(strftime(received_at::TIMESTAMP + INTERVAL 8 HOUR, '%Y%m%d') AS INTEGER) AS day FROM app_log)
SELECT day FROM d WHERE day NOT IN (SELECT day FROM p WHERE day IS NOT NULL)
