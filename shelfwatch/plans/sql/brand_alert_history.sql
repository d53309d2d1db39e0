-- brand_alert_history: reference result in DuckDB SQL over the input tables (views named after them).
WITH merges AS (
    SELECT DISTINCT version, committed_at FROM table_commits WHERE table_name = 'product' AND operation = 'MERGE'
),
pairs AS (
    SELECT version AS current_version, lag(version) OVER (ORDER BY committed_at, version) AS previous_version FROM merges
    QUALIFY previous_version IS NOT NULL
),
sell AS (
    SELECT * FROM product_versions WHERE forsale IS NOT NULL AND forsale <> 'no'
),
hist_diff AS (
    SELECT pr.current_version, pr.previous_version, c.manufacturer_id, b.manufacturer AS brand, c.mpn, c.id,
           c.ptype_id, c.ptype_group_id, c.today_vendor_id, c.total_quantity AS current_quantity,
           p.total_quantity AS previous_quantity, c.today_cost AS current_cost, p.today_cost AS previous_cost,
           c.today_price AS current_price, p.today_price AS previous_price,
           CASE WHEN CAST(c.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) = 0 OR abs(CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) / CAST(p.today_cost AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS cost_pct, CASE WHEN CAST(c.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) = 0 OR abs(CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) / CAST(p.today_price AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS price_pct
    FROM pairs pr
    JOIN sell c ON c.version = pr.current_version
    JOIN sell p ON p.version = pr.previous_version AND c.manufacturer_id = p.manufacturer_id AND c.mpn = p.mpn
               AND c.today_vendor_id = p.today_vendor_id AND c.original_vendor_id = p.original_vendor_id
    LEFT JOIN brands b ON b.manufacturer_id = c.manufacturer_id
),
parts AS (
    SELECT DISTINCT f.manufacturer_id, f.sku AS mpn
    FROM catalog_fitments f
    WHERE f.vehicle_id IN (SELECT catalog_vehicle_id FROM vehicle_domains WHERE domain = 'www.gearline.example')
),
scoped AS (
    SELECT DISTINCT d.*, 'www.gearline.example' AS domain
    FROM hist_diff d
    WHERE EXISTS (SELECT 1 FROM parts p WHERE p.manufacturer_id = d.manufacturer_id AND p.mpn = d.mpn)
),
hist AS (
    SELECT current_version, previous_version, domain, manufacturer_id, brand, count(DISTINCT mpn) AS total_mpn,
           count(*) FILTER (WHERE cost_pct > 5) AS cu, count(*) FILTER (WHERE price_pct > 5) AS pu
    FROM scoped GROUP BY current_version, previous_version, domain, manufacturer_id, brand
),
backfill AS (
    SELECT current_version, previous_version, domain, manufacturer_id, brand, total_mpn,
           CASE WHEN (cu) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((cu) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END AS cost_up_share, CASE WHEN (pu) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((pu) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END AS price_up_share,
           coalesce(CASE WHEN (cu) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((cu) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END > 4.99 AND CASE WHEN (pu) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((pu) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END > 4.99, false) AS alerted
    FROM hist
)
SELECT manufacturer_id, max(brand) AS brand, count(*) AS pairs, count(*) FILTER (WHERE alerted) AS alerts,
       min(current_version) FILTER (WHERE alerted) AS first_alert_version,
       max(current_version) FILTER (WHERE alerted) AS last_alert_version
FROM backfill GROUP BY manufacturer_id ORDER BY manufacturer_id
