-- Each figure of a user counted on its own over the current rows and the stored page records.
WITH c AS (SELECT DISTINCT source['table'] AS t, CASE WHEN op = 'd' THEN before ELSE after END AS r, op, ts_ms, seq FROM db_changes),
n AS (SELECT *, row_number() OVER (PARTITION BY t, r['id'] ORDER BY ts_ms DESC, seq DESC) AS newest FROM c WHERE r['id'] IS NOT NULL),
cur AS (SELECT t, r FROM n WHERE newest = 1 AND op <> 'd'),
u AS (SELECT t, r, CASE WHEN t = 'user_info' THEN r['id'] ELSE r['user_id'] END AS user_id FROM cur
      WHERE t IN ('user_info', 'order_info', 'payment_info', 'order_refund_info', 'comment_info', 'favor_info')),
v AS (SELECT common.uid AS user_id, (make_timestamp(CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END * 1000) + INTERVAL 8 HOUR)::DATE AS day
      FROM page_topic WHERE common.uid <> ''),
ids AS (SELECT user_id FROM u WHERE user_id IS NOT NULL UNION SELECT user_id FROM v),
days AS (SELECT user_id, count(DISTINCT day) AS visit_days FROM v GROUP BY 1),
money AS (SELECT user_id,
    sum(TRY_CAST(r['total_amount'] AS DECIMAL(16,2))) FILTER (t = 'payment_info' AND r['payment_status'] = '1602') AS paid,
    sum(TRY_CAST(r['refund_amount'] AS DECIMAL(16,2))) FILTER (t = 'order_refund_info' AND r['refund_status'] = '0705') AS refunded FROM u GROUP BY 1),
seen AS (SELECT user_id, count(*) FILTER (t = 'order_info') AS orders, count(*) FILTER (t = 'comment_info') AS reviews,
    count(*) FILTER (t = 'favor_info' AND r['is_cancel'] = '0') AS favourites,
    min(TRY_CAST(r['create_time'] AS BIGINT)) FILTER (t = 'order_info') AS first_order_ms,
    max(TRY_CAST(r['create_time'] AS BIGINT)) FILTER (t = 'order_info') AS last_order_ms FROM u GROUP BY 1)
SELECT ids.user_id, i.r['nick_name'] AS nick_name, i.r['user_level'] AS user_level, coalesce(orders, 0) AS orders, first_order_ms, last_order_ms,
       CAST(coalesce(paid, 0) AS DECIMAL(16,2)) AS paid_amount, CAST(coalesce(refunded, 0) AS DECIMAL(16,2)) AS refunded_amount,
       coalesce(reviews, 0) AS reviews, coalesce(favourites, 0) AS favourites, coalesce(visit_days, 0) AS visit_days
FROM ids LEFT JOIN u i ON i.t = 'user_info' AND i.user_id = ids.user_id LEFT JOIN days ON days.user_id = ids.user_id
LEFT JOIN money ON money.user_id = ids.user_id LEFT JOIN seen ON seen.user_id = ids.user_id
