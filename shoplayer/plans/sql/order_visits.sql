-- For each new order, all earlier visits of its user, ranked; then all earlier searches of the chosen one.
WITH v AS (SELECT *, common.uid AS uid, common.sid AS vsid, CASE WHEN ts < 10000000000 THEN ts * 1000 ELSE ts END AS ms
           FROM page_topic WHERE page IS NOT NULL AND ts IS NOT NULL AND common.sid IS NOT NULL AND common.uid <> ''),
visit AS (SELECT DISTINCT ON (uid, vsid) uid, vsid, ms, common.ch AS ch, page.page_id AS landing_page FROM v ORDER BY uid, vsid, ms, topic_offset),
o AS (SELECT DISTINCT ON (seq) seq, ts_ms, after['id'] AS order_id, after['user_id'] AS user_id, TRY_CAST(after['total_amount'] AS DECIMAL(16,2)) AS total_amount
      FROM db_changes WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL),
j AS (SELECT o.*, visit.vsid, visit.ms AS visit_ms, ch, landing_page, row_number() OVER (PARTITION BY seq ORDER BY visit.ms DESC, vsid) AS rn
      FROM o LEFT JOIN visit ON visit.uid = o.user_id AND visit.ms <= o.ts_ms)
SELECT seq, ts_ms, order_id, user_id, total_amount, vsid AS sid, visit_ms, ch, landing_page,
       (SELECT arg_max(page.item, (ms, topic_offset)) FROM v WHERE v.uid = j.user_id AND v.vsid = j.vsid AND v.ms <= j.ts_ms
        AND page.last_page_id = 'search' AND page.item_type = 'keyword' AND page.item IS NOT NULL) AS keyword
FROM j WHERE rn = 1
