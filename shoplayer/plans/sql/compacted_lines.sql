-- Latest record per order-line key; a delete (null value) removes the key.
WITH r AS (SELECT coalesce(after['id'], before['id']) AS k, seq, CASE WHEN op = 'd' THEN NULL ELSE after END AS v
           FROM (SELECT DISTINCT ON (seq) * FROM db_changes) WHERE source['table'] = 'order_detail'),
w AS (SELECT k, arg_max_null(v, seq) AS v, max(seq) AS seq FROM r WHERE k IS NOT NULL GROUP BY k)
SELECT k AS id, seq, v['sku_id'] AS sku_id, v['sku_num'] AS sku_num,
       TRY_CAST(v['split_total_amount'] AS DECIMAL(16,2)) AS split_total_amount
FROM w WHERE v IS NOT NULL
