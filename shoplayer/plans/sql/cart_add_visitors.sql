-- Users' first cart addition of the day, counted per 3-second window.
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE source['table'] = 'cart_info' AND after IS NOT NULL),
adds AS (SELECT after['user_id'] AS user_id, ts_ms,
                CAST(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR AS DATE) AS day FROM c
         WHERE op = 'c' OR (op = 'u' AND before['sku_num'] IS NOT NULL
                            AND TRY_CAST(after['sku_num'] AS BIGINT) > TRY_CAST(before['sku_num'] AS BIGINT))),
f AS (SELECT user_id, day, min(ts_ms) AS ms FROM adds WHERE user_id IS NOT NULL GROUP BY ALL),
a AS (SELECT ms - (ms % 3000) AS stt_ms, count(*) AS cart_add_uu_ct FROM f GROUP BY 1)
SELECT strftime(make_timestamp(stt_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS stt,
       strftime(make_timestamp((stt_ms + 3000) * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M:%S') AS edt,
       strftime(make_timestamp(stt_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date, cart_add_uu_ct FROM a
