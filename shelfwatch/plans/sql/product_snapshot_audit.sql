-- product_snapshot_audit: reference result in DuckDB SQL over the input tables (views named after them).
WITH pv AS (SELECT * FROM product_versions),
collapsed AS (
    SELECT version, id, manufacturer_id, mpn, ptype_id, ptype_group_id, original_vendor_id, original_price, original_cost,
           today_vendor_id, total_quantity, today_cost, today_price, forsale, count(*) AS n
    FROM pv GROUP BY ALL
),
keys AS (
    SELECT version, manufacturer_id, mpn, today_vendor_id, original_vendor_id, sum(n) AS k
    FROM collapsed
    WHERE manufacturer_id IS NOT NULL AND mpn IS NOT NULL AND today_vendor_id IS NOT NULL AND original_vendor_id IS NOT NULL
    GROUP BY ALL
)
SELECT c.version, CAST(sum(n) AS BIGINT) AS rows, CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(coalesce(sum(n) FILTER (WHERE manufacturer_id IS NULL OR mpn IS NULL OR today_vendor_id IS NULL
                                    OR original_vendor_id IS NULL), 0) AS BIGINT) AS null_key_rows,
       CAST(coalesce(max(k.r), 0) AS BIGINT) AS repeated_keys,
       CAST(coalesce(sum(n) FILTER (WHERE forsale IS NULL OR forsale = 'no'), 0) AS BIGINT) AS unsellable_rows,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_ids
FROM collapsed c
LEFT JOIN (SELECT version, count(*) FILTER (WHERE k > 1) AS r FROM keys GROUP BY version) k ON k.version = c.version
GROUP BY c.version ORDER BY c.version
