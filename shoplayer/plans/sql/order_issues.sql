-- Orders checked one rule at a time over the current rows of their tables.
WITH c AS (SELECT DISTINCT source['table'] AS t, CASE WHEN op = 'd' THEN before ELSE after END AS r, op, ts_ms, seq FROM db_changes),
n AS (SELECT *, row_number() OVER (PARTITION BY t, r['id'] ORDER BY ts_ms DESC, seq DESC) AS newest FROM c WHERE r['id'] IS NOT NULL),
cur AS (SELECT t, r FROM n WHERE newest = 1 AND op <> 'd'),
m AS (SELECT t, r, coalesce(TRY_CAST(coalesce(r['split_total_amount'], r['total_amount']) AS DECIMAL(16,2)), 0) AS amount FROM cur),
ids AS (SELECT r['id'] AS order_id FROM cur WHERE t = 'order_info'
        UNION SELECT r['order_id'] FROM cur WHERE t IN ('order_detail', 'payment_info', 'refund_payment') AND r['order_id'] IS NOT NULL),
o AS (SELECT ids.order_id, i.r IS NOT NULL AS known, i.r['order_status'] AS order_status, i.amount AS order_amount,
        coalesce((SELECT sum(amount) FROM m WHERE t = 'order_detail' AND r['order_id'] = ids.order_id), 0) AS line_amount,
        coalesce((SELECT sum(amount) FROM m WHERE t = 'payment_info' AND r['payment_status'] = '1602' AND r['order_id'] = ids.order_id), 0) AS paid_amount,
        coalesce((SELECT sum(amount) FROM m WHERE t = 'refund_payment' AND r['refund_status'] = '1602' AND r['order_id'] = ids.order_id), 0) AS refunded_amount
      FROM ids LEFT JOIN m i ON i.t = 'order_info' AND i.r['id'] = ids.order_id),
f AS (SELECT 'no_order' AS issue, * FROM o WHERE NOT known
      UNION ALL SELECT 'lines', * FROM o WHERE known AND abs(line_amount - order_amount) > 0.50
      UNION ALL SELECT 'payment', * FROM o WHERE known
                AND abs(paid_amount - CASE WHEN order_status IN ('1002', '1004', '1005', '1006') THEN order_amount ELSE 0 END) > 0.50
      UNION ALL SELECT 'refund', * FROM o WHERE known AND refunded_amount - paid_amount > 0.50)
SELECT order_id, issue, order_status, order_amount, line_amount, paid_amount, refunded_amount FROM f
