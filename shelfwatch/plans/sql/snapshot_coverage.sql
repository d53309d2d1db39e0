-- snapshot_coverage: reference result in DuckDB SQL over the input tables (views named after them).
WITH commits AS (
    SELECT table_name, version, max(operation) AS operation, max(committed_at) AS committed_at
    FROM table_commits WHERE table_name IN ('product', 'shipping') GROUP BY table_name, version
),
stored AS (
    SELECT 'product' AS table_name, version, count(*) AS snapshot_rows FROM product_versions GROUP BY version
    UNION ALL
    SELECT 'shipping' AS table_name, version, count(*) AS snapshot_rows FROM shipping_versions GROUP BY version
)
SELECT coalesce(c.table_name, s.table_name) AS table_name, coalesce(c.version, s.version) AS version, c.operation,
       timezone('UTC', c.committed_at) AS committed_at, CAST(coalesce(s.snapshot_rows, 0) AS BIGINT) AS snapshot_rows
FROM commits c FULL OUTER JOIN stored s ON c.table_name = s.table_name AND c.version = s.version
ORDER BY 1, 2
