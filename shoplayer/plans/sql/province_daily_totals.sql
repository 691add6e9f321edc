-- Order amount and distinct orders per province per shop calendar day (UTC+08:00), with names.
WITH db AS (SELECT DISTINCT ON (seq) * FROM db_changes),
orders AS (
  SELECT after['id'] AS order_id, any_value(after['province_id']) AS province_id
  FROM db WHERE source['table'] = 'order_info' AND op = 'c' AND after IS NOT NULL GROUP BY 1),
versions AS (
  SELECT l.after['id'] AS id, l.after['order_id'] AS order_id, o.province_id, l.seq, l.ts_ms,
         coalesce(TRY_CAST(l.after['split_total_amount'] AS DECIMAL(16,2)), 0) AS amt
  FROM db l JOIN orders o ON l.after['order_id'] = o.order_id
  WHERE l.source['table'] = 'order_detail' AND l.after IS NOT NULL),
flagged AS (
  SELECT *, seq < max(seq) OVER (PARTITION BY id) AS superseded,
         strftime(make_timestamp(ts_ms * 1000) + INTERVAL 8 HOUR, '%Y-%m-%d') AS day FROM versions),
agg AS (
  SELECT day, province_id,
         CAST(coalesce(sum(amt) FILTER (WHERE NOT superseded), 0) AS DECIMAL(16,2)) AS order_amount,
         count(DISTINCT order_id) AS order_count
  FROM flagged GROUP BY day, province_id),
dimc AS (
  SELECT DISTINCT ON (seq) seq, op, after,
         CASE WHEN op = 'd' OR after IS NULL THEN before['id'] ELSE after['id'] END AS id
  FROM dim_changes WHERE source['table'] = 'base_province'),
del AS (SELECT id, max(seq) AS d FROM dimc WHERE op = 'd' GROUP BY id),
live AS (SELECT id, max(seq) AS l FROM dimc WHERE op <> 'd' GROUP BY id),
nm AS (
  SELECT id, arg_max(after['name'], seq) AS name, max(seq) AS s FROM dimc
  WHERE op <> 'd' AND after['name'] IS NOT NULL AND after['name'] <> '' GROUP BY id),
prov AS (
  SELECT live.id, CASE WHEN nm.s > coalesce(del.d, -1) THEN nm.name END AS name
  FROM live LEFT JOIN del USING (id) LEFT JOIN nm USING (id)
  WHERE live.l > coalesce(del.d, -1))
SELECT day AS cur_date, agg.province_id, coalesce(prov.name, '') AS province_name, order_count, order_amount
FROM agg LEFT JOIN prov ON agg.province_id = prov.id
