-- Each change as the row it describes.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
img AS (SELECT seq, source['table'] AS table_name, op, ts_ms,
               CASE WHEN op = 'd' OR after IS NULL OR cardinality(after) = 0 THEN before ELSE after END AS image
        FROM db)
SELECT seq, table_name, op, ts_ms, image['id'] AS row_id, image FROM img
