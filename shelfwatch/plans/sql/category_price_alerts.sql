-- category_price_alerts: reference result in DuckDB SQL over the input tables (views named after them).
WITH recent AS (
    SELECT table_name, version, committed_at, operation,
           CAST(row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, version DESC) - 1 AS INTEGER) AS rank
    FROM table_commits
    WHERE operation = 'MERGE'
    QUALIFY rank < 20
),
lb_cand AS (
    SELECT table_name, version, rank, CAST(floor(epoch(committed_at)) AS BIGINT) AS t,
           lag(version) OVER (PARTITION BY table_name ORDER BY rank) AS newer_version,
           lag(CAST(floor(epoch(committed_at)) AS BIGINT)) OVER (PARTITION BY table_name ORDER BY rank) AS newer_t
    FROM recent
),
lb_now AS (
    SELECT table_name, max(version) FILTER (WHERE rank = 0) AS current_version, max(t) FILTER (WHERE rank = 0) AS t0
    FROM lb_cand GROUP BY table_name
),
lb_pick AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.table_name ORDER BY abs(c.t - (z.t0 - 86400)), c.rank) AS rn
    FROM lb_cand c JOIN lb_now z USING (table_name)
    WHERE c.rank >= 1
),
baseline AS (
    SELECT z.table_name, z.current_version,
           CASE WHEN p.version IS NULL THEN NULL
                WHEN p.newer_t - p.t > 0 AND p.newer_t - p.t < 900 THEN p.newer_version
                ELSE p.version END AS previous_version
    FROM lb_now z LEFT JOIN (SELECT * FROM lb_pick WHERE rn = 1) p USING (table_name)
),
vnames AS (
    SELECT vendor_id, max(vendor_name) AS vendor_name FROM vendor_accounts GROUP BY vendor_id
),
pv_cur AS (
    SELECT id, manufacturer_id, mpn, ptype_id, ptype_group_id, original_vendor_id, original_price, original_cost,
           today_vendor_id, total_quantity, today_cost, today_price
    FROM product_versions
    WHERE version = (SELECT current_version FROM baseline WHERE table_name = 'product') AND forsale IS NOT NULL AND forsale <> 'no'
),
pv_prev AS (
    SELECT id, manufacturer_id, mpn, ptype_id, ptype_group_id, original_vendor_id, original_price, original_cost,
           today_vendor_id, total_quantity, today_cost, today_price
    FROM product_versions
    WHERE version = (SELECT previous_version FROM baseline WHERE table_name = 'product') AND forsale IS NOT NULL AND forsale <> 'no'
),
diff_raw AS (
    SELECT c.id, c.manufacturer_id, b.manufacturer AS brand, c.mpn, c.ptype_id, c.ptype_group_id, g.name AS group_name,
           c.today_vendor_id, v.vendor_name,
           c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity,
           c.today_cost AS current_cost, p.today_cost AS previous_cost, CASE WHEN CAST(c.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) = 0 OR abs(CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) / CAST(p.today_cost AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS cost_pct,
           c.today_price AS current_price, p.today_price AS previous_price, CASE WHEN CAST(c.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) = 0 OR abs(CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) / CAST(p.today_price AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS price_pct
    FROM pv_cur c
    JOIN pv_prev p ON c.manufacturer_id = p.manufacturer_id AND c.mpn = p.mpn
                  AND c.today_vendor_id = p.today_vendor_id AND c.original_vendor_id = p.original_vendor_id
    LEFT JOIN brands b ON b.manufacturer_id = c.manufacturer_id
    LEFT JOIN vnames v ON v.vendor_id = c.today_vendor_id
    LEFT JOIN ptype_groups g ON g.id = c.ptype_group_id
),
diff AS (
    SELECT id, manufacturer_id, brand, mpn, ptype_id, ptype_group_id, group_name, today_vendor_id, vendor_name,
           current_quantity, previous_quantity, current_cost, previous_cost, cost_pct,
           CAST(cost_pct <> 0 AS INTEGER) AS cost_mark, current_price, previous_price, price_pct,
           CAST(price_pct <> 0 AS INTEGER) AS price_mark
    FROM diff_raw
),
parts AS (
    SELECT DISTINCT f.manufacturer_id, f.sku AS mpn
    FROM catalog_fitments f
    WHERE f.vehicle_id IN (SELECT catalog_vehicle_id FROM vehicle_domains WHERE domain = 'www.gearline.example')
),
scoped AS (
    SELECT DISTINCT d.*, 'www.gearline.example' AS domain
    FROM diff d
    WHERE EXISTS (SELECT 1 FROM parts p WHERE p.manufacturer_id = d.manufacturer_id AND p.mpn = d.mpn)
),
cat AS (
    SELECT domain, ptype_group_id, group_name, count(DISTINCT mpn) AS total_mpn,
           count(*) FILTER (WHERE cost_pct > 5) AS cost_up_count, count(*) FILTER (WHERE price_pct > 5) AS price_up_count
    FROM scoped GROUP BY domain, ptype_group_id, group_name
)
SELECT domain, ptype_group_id, group_name, total_mpn, cost_up_count, CASE WHEN (cost_up_count) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((cost_up_count) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END AS cost_up_share,
       price_up_count, CASE WHEN (price_up_count) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((price_up_count) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END AS price_up_share,
       coalesce(CASE WHEN (cost_up_count) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((cost_up_count) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END > 4.99 AND CASE WHEN (price_up_count) IS NULL OR (total_mpn) IS NULL OR (total_mpn) = 0 THEN NULL ELSE (((price_up_count) * 20000 + (total_mpn)) // (2 * (total_mpn)))::DOUBLE / 100 END > 4.99, false) AS alerted
FROM cat ORDER BY ptype_group_id NULLS LAST
