-- shipping_snapshot_audit: reference result in DuckDB SQL over the input tables (views named after them).
WITH collapsed AS (
    SELECT version, vendor_id, product_id, shipping_price, shipping_cost, shipping_zone_id, count(*) AS n
    FROM shipping_versions GROUP BY ALL
),
pairs AS (
    SELECT version, count(*) FILTER (WHERE k > 1) AS r
    FROM (SELECT version, product_id, vendor_id, sum(n) AS k FROM collapsed WHERE shipping_zone_id = 1 GROUP BY ALL)
    GROUP BY version
)
SELECT c.version, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE shipping_zone_id = 1), 0) AS BIGINT) AS zone1_rows,
       CAST(coalesce(max(p.r), 0) AS BIGINT) AS multi_rate_pairs,
       CAST(coalesce(sum(n) FILTER (WHERE shipping_cost IS NULL), 0) AS BIGINT) AS null_cost_rows,
       CAST(count(DISTINCT product_id) AS BIGINT) AS products
FROM collapsed c LEFT JOIN pairs p ON p.version = c.version
GROUP BY c.version ORDER BY c.version
