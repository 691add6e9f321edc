-- Order lines with the last province name, in log order, among the changes up to the line's time.
WITH l AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE source['table'] = 'order_detail' AND after IS NOT NULL),
o AS (SELECT DISTINCT ON (after['id']) after['id'] AS order_id, after['province_id'] AS province_id FROM db_changes
      WHERE source['table'] = 'order_info' AND op = 'c' ORDER BY after['id'], seq DESC),
n AS (SELECT seq, ts_ms, CASE WHEN op = 'd' THEN before['id'] ELSE after['id'] END AS id, CASE WHEN op = 'd' THEN '' ELSE after['name'] END AS name
      FROM dim_history WHERE source['table'] = 'base_province' AND (op = 'd' OR after['name'] <> ''))
SELECT l.seq, l.after['id'] AS id, o.order_id, l.ts_ms, o.province_id,
       coalesce((SELECT max_by(name, n.seq) FROM n WHERE n.id = o.province_id AND n.ts_ms <= l.ts_ms), '') AS province_name
FROM l JOIN o ON o.order_id = l.after['order_id']
