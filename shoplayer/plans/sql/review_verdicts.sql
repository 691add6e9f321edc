-- Joined review events deduplicated on (order_id, ts_ms) and graded P0 or P1.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
p AS (SELECT unnest(string_split(line, ',')) AS piece FROM word_files),
lex AS (SELECT DISTINCT regexp_replace(piece, '^\s+|\s+$', '', 'g') AS word FROM p),
lw AS (SELECT word FROM lex WHERE word <> ''),
pat AS (SELECT string_agg(regexp_escape(word), '|' ORDER BY length(word) DESC, word) AS pattern FROM lw),
rv AS (SELECT * FROM db WHERE source['table'] = 'comment_info' AND after IS NOT NULL),
oc AS (SELECT * FROM db WHERE source['table'] = 'order_info' AND after IS NOT NULL),
j AS (SELECT rv.after['order_id'] AS order_id, rv.ts_ms, rv.seq AS rs, oc.seq AS os, rv.after['user_id'] AS user_id,
             oc.after['consignee'] AS consignee, rv.after['comment_txt'] AS comment_txt
      FROM rv JOIN oc ON oc.after['id'] = rv.after['order_id'] AND oc.ts_ms BETWEEN rv.ts_ms - 60000 AND rv.ts_ms + 60000),
k AS (SELECT order_id, ts_ms, arg_min(user_id, (rs, os)) AS user_id, arg_min(consignee, (rs, os)) AS consignee,
             coalesce(arg_min(comment_txt, (rs, os)), '') AS msg FROM j GROUP BY order_id, ts_ms),
l AS (SELECT k.*, string_split(regexp_replace(msg, ',+$', ''), ',')[-1] AS last,
             regexp_extract_all(msg, (SELECT pattern FROM pat)) AS found FROM k)
SELECT l.order_id, l.user_id, l.consignee, l.ts_ms, strftime(make_timestamp(l.ts_ms * 1000) + INTERVAL 8 HOUR, '%Y%m%d') AS ds,
       l.msg, CASE WHEN lw.word IS NOT NULL THEN 1 ELSE 0 END AS is_violation,
       CASE WHEN lw.word IS NOT NULL THEN 'P0' WHEN len(found) > 0 THEN 'P1' ELSE '' END AS violation_grade,
       CASE WHEN lw.word IS NOT NULL THEN l.last WHEN len(found) > 0 THEN array_to_string(found, ', ') ELSE '' END AS violation_msg
FROM l LEFT JOIN lw ON lw.word = l.last
