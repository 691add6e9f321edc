-- Rows of cart lake partition 20260305: distinct cart ids changed (c or u) that day.
SELECT '20260305' AS ds, count(DISTINCT after['id']) AS row_count FROM db_changes
WHERE source['table'] = 'cart_info' AND op IN ('c', 'u') AND after IS NOT NULL
  AND strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') = '20260305'
