-- Payment updates whose status becomes 1602 from any present value.
SELECT seq, after['id'] AS id, after['order_id'] AS order_id, ts_ms, before['payment_status'] AS from_value
FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
WHERE source['table'] = 'payment_info' AND op = 'u' AND after['payment_status'] = '1602'
  AND before['payment_status'] IS NOT NULL
