-- Inserted reviews graded P0 (last piece listed) or P1 (listed words found, leftmost-longest).
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
p AS (SELECT unnest(string_split(line, ',')) AS piece FROM word_files),
lex AS (SELECT DISTINCT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS word FROM p),
lw AS (SELECT word FROM lex WHERE word <> ''),
pat AS (SELECT string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) AS pattern FROM lw),
o AS (SELECT after['id'] AS oid, min(after['consignee']) AS consignee FROM db
      WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL GROUP BY 1),
rv AS (SELECT after['id'] AS id, after['user_id'] AS user_id, after['order_id'] AS order_id, ts_ms,
              coalesce(after['comment_txt'], '') AS msg FROM db
       WHERE source['table'] = 'comment_info' AND op = 'c' AND after IS NOT NULL),
l AS (SELECT rv.*, string_split(regexp_replace(msg, ',+$', ''), ',')[-1] AS last,
             regexp_extract_all(msg, (SELECT pattern FROM pat)) AS found FROM rv)
SELECT l.id, l.user_id, o.consignee, l.ts_ms, strftime(make_timestamp(l.ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       l.msg, CASE WHEN lw.word IS NOT NULL THEN 1 ELSE 0 END AS is_violation,
       CASE WHEN lw.word IS NOT NULL THEN 'P0' WHEN len(found) > 0 THEN 'P1' ELSE '' END AS violation_grade,
       CASE WHEN lw.word IS NOT NULL THEN l.last WHEN len(found) > 0 THEN array_to_string(found, ', ') ELSE '' END AS violation_msg
FROM l LEFT JOIN o ON o.oid = l.order_id LEFT JOIN lw ON lw.word = l.last
