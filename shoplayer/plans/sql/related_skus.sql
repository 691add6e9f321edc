-- All pairs of products that a device viewed, counted and ranked.
WITH v AS (SELECT DISTINCT page.item AS sku_id, common.mid AS mid FROM page_topic
           WHERE page.page_id = 'good_detail' AND page.item_type = 'sku_id' AND page.item <> '' AND common.mid <> ''),
n AS (SELECT sku_id, count(*) AS viewers FROM v GROUP BY 1),
c AS (SELECT a.sku_id, b.sku_id AS other, count(*) AS both_viewed FROM v a JOIN v b ON a.mid = b.mid AND a.sku_id <> b.sku_id GROUP BY 1, 2),
s AS (SELECT c.*, both_viewed / (a.viewers + b.viewers - both_viewed) AS similarity FROM c JOIN n a ON a.sku_id = c.sku_id JOIN n b ON b.sku_id = other),
r AS (SELECT *, row_number() OVER (PARTITION BY sku_id ORDER BY similarity DESC, other) AS rank FROM s)
SELECT sku_id, CAST(rank AS INTEGER) AS rank, other AS related_sku_id, both_viewed AS common_devices, similarity FROM r WHERE rank <= 10
