-- Calendar columns of each change's time in UTC+08:00.
SELECT seq, ts_ms,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS event_date,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS event_time,
       strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       ts_ms - (ts_ms % 1000) AS back_ms
FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
