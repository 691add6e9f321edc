-- MD5 row keys and shards (128 buckets; user 42 fixed at 0000) of users that placed orders.
WITH u AS (SELECT DISTINCT after['user_id'] AS key FROM db_changes
           WHERE source['table'] = 'order_info' AND after['user_id'] IS NOT NULL)
SELECT key, md5(key) AS row_key,
       CASE WHEN lower(key) = '42' THEN '0000'
            ELSE lpad(CAST(CAST(('0x' || right(md5(key), 3)) AS INTEGER) % 128 AS VARCHAR), 4, '0') END AS shard
FROM u
