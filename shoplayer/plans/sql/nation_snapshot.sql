-- The nation table as snapshot-read changes at 1772380800000.
SELECT CAST(n_nationkey AS VARCHAR) AS row_key, 'r' AS op, CAST(NULL AS MAP(VARCHAR, VARCHAR)) AS before,
       MAP {'n_nationkey': CAST(n_nationkey AS VARCHAR), 'n_name': n_name, 'n_regionkey': CAST(n_regionkey AS VARCHAR)} AS after,
       MAP {'db': 'shop', 'table': 'nation', 'ts_ms': '1772380800000'} AS source, CAST(1772380800000 AS BIGINT) AS ts_ms
FROM nation
