-- Cart inserts, with any quantity, and updates that raise the quantity.
WITH c AS (SELECT * FROM (SELECT DISTINCT ON (seq) * FROM db_changes)
           WHERE source['table'] = 'cart_info' AND op IN ('c', 'u') AND after IS NOT NULL)
SELECT after['id'] AS id, after['user_id'] AS user_id, after['sku_id'] AS sku_id,
       CASE WHEN op = 'c' THEN after['sku_num']
            ELSE CAST(TRY_CAST(after['sku_num'] AS BIGINT) - TRY_CAST(before['sku_num'] AS BIGINT) AS VARCHAR) END AS sku_num,
       ts_ms AS ts
FROM c
WHERE op = 'c'
   OR (op = 'u' AND before['sku_num'] IS NOT NULL
       AND TRY_CAST(after['sku_num'] AS BIGINT) > TRY_CAST(before['sku_num'] AS BIGINT))
