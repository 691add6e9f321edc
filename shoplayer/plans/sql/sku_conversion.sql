-- Four separate counts of distinct visitors and users per day and SKU.
WITH c AS (SELECT *, source['table'] AS t FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE after IS NOT NULL),
lines AS (SELECT l.after['sku_id'] AS sku_id, l.after['order_id'] AS order_id, l.ts_ms, o.after['user_id'] AS user_id
          FROM c l JOIN c o ON o.t = 'order_info' AND o.op = 'c' AND o.after['id'] = l.after['order_id'] WHERE l.t = 'order_detail' AND l.op = 'c'),
steps AS (
    SELECT 1 AS step, CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END AS ms, page.item AS sku_id, common.mid AS who
    FROM page_topic WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id'
    UNION ALL SELECT 2, ts_ms, after['sku_id'], after['user_id'] FROM c WHERE t = 'cart_info' AND (op = 'c' OR (op = 'u'
        AND TRY_CAST(after['sku_num'] AS BIGINT) > TRY_CAST(before['sku_num'] AS BIGINT)))
    UNION ALL SELECT 3, ts_ms, sku_id, user_id FROM lines
    UNION ALL SELECT 4, p.ts_ms, sku_id, user_id FROM lines JOIN c p ON p.t = 'payment_info' AND p.op = 'u' AND p.after['order_id'] = lines.order_id
        AND p.after['payment_status'] = '1602' AND p.before['payment_status'] IS NOT NULL)
SELECT strftime(make_timestamp(ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS dt, sku_id,
       count(DISTINCT who) FILTER (step = 1) AS visitors, count(DISTINCT who) FILTER (step = 2) AS cart_users,
       count(DISTINCT who) FILTER (step = 3) AS order_users, count(DISTINCT who) FILTER (step = 4) AS paid_users
FROM steps WHERE sku_id IS NOT NULL AND who IS NOT NULL AND ms IS NOT NULL GROUP BY 1, 2
