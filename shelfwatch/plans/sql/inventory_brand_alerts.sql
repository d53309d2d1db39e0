-- inventory_brand_alerts: reference result in DuckDB SQL over the input tables (views named after them).
WITH gap_ops(table_name, operation) AS (
    VALUES ('product', 'MERGE'), ('shipping', 'CREATE OR REPLACE TABLE AS SELECT')
),
gap_recent AS (
    SELECT c.table_name, c.version, c.committed_at, c.operation,
           row_number() OVER (PARTITION BY c.table_name ORDER BY c.committed_at DESC, c.version DESC) - 1 AS rank
    FROM table_commits c JOIN gap_ops g ON c.table_name = g.table_name AND c.operation = g.operation
),
gap_ranks AS (
    SELECT table_name, max(operation) AS operation,
           max(version) FILTER (WHERE rank = 0) AS v0, max(version) FILTER (WHERE rank = 1) AS v1,
           max(version) FILTER (WHERE rank = 2) AS v2,
           max(floor(epoch(committed_at))) FILTER (WHERE rank = 0) AS t0,
           max(floor(epoch(committed_at))) FILTER (WHERE rank = 1) AS t1
    FROM gap_recent WHERE rank < 10 GROUP BY table_name
),
gap_baseline AS (
    SELECT table_name, operation, v0 AS current_version,
           CASE WHEN v1 IS NULL THEN NULL WHEN t0 - t1 < 3600 THEN v2 ELSE v1 END AS previous_version
    FROM gap_ranks
),
inv_cur_p AS (
    SELECT id, manufacturer_id, mpn, ptype_id, ptype_group_id, original_vendor_id, original_price, original_cost,
           today_vendor_id, total_quantity, today_cost, today_price
    FROM product_versions
    WHERE version = (SELECT current_version FROM gap_baseline WHERE table_name = 'product') AND forsale IS NOT NULL AND forsale <> 'no'
),
inv_prev_p AS (
    SELECT id, manufacturer_id, mpn, ptype_id, ptype_group_id, original_vendor_id, original_price, original_cost,
           today_vendor_id, total_quantity, today_cost, today_price
    FROM product_versions
    WHERE version = (SELECT previous_version FROM gap_baseline WHERE table_name = 'product') AND forsale IS NOT NULL AND forsale <> 'no'
),
rates_cur AS (
    SELECT * FROM shipping_versions
    WHERE version = (SELECT current_version FROM gap_baseline WHERE table_name = 'shipping') AND shipping_zone_id = 1
),
rates_prev AS (
    SELECT * FROM shipping_versions
    WHERE version = (SELECT previous_version FROM gap_baseline WHERE table_name = 'shipping') AND shipping_zone_id = 1
),
pws_cur AS (
    SELECT p.*, coalesce(r.shipping_price, 0.0) AS shipping_price, coalesce(r.shipping_cost, 0.0) AS shipping_cost
    FROM inv_cur_p p LEFT JOIN rates_cur r ON r.product_id = p.id AND r.vendor_id = p.today_vendor_id
),
pws_prev AS (
    SELECT p.*, coalesce(r.shipping_price, 0.0) AS shipping_price, coalesce(r.shipping_cost, 0.0) AS shipping_cost
    FROM inv_prev_p p LEFT JOIN rates_prev r ON r.product_id = p.id AND r.vendor_id = p.today_vendor_id
),
vnames AS (
    SELECT vendor_id, max(vendor_name) AS vendor_name FROM vendor_accounts GROUP BY vendor_id
),
inv_raw AS (
    SELECT c.id, c.manufacturer_id, b.manufacturer AS brand, c.mpn, c.ptype_id, c.ptype_group_id, g.name AS group_name,
           c.today_vendor_id, v.vendor_name,
           c.total_quantity AS current_quantity, p.total_quantity AS previous_quantity,
           CASE WHEN CAST(c.total_quantity AS DOUBLE) IS NULL OR CAST(p.total_quantity AS DOUBLE) IS NULL OR CAST(p.total_quantity AS DOUBLE) = 0 OR abs(CAST(c.total_quantity AS DOUBLE) - CAST(p.total_quantity AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.total_quantity AS DOUBLE) - CAST(p.total_quantity AS DOUBLE)) / CAST(p.total_quantity AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS quantity_pct,
           c.today_cost AS current_cost, p.today_cost AS previous_cost, CASE WHEN CAST(c.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) IS NULL OR CAST(p.today_cost AS DOUBLE) = 0 OR abs(CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_cost AS DOUBLE) - CAST(p.today_cost AS DOUBLE)) / CAST(p.today_cost AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS cost_pct,
           c.today_price AS current_price, p.today_price AS previous_price, CASE WHEN CAST(c.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) IS NULL OR CAST(p.today_price AS DOUBLE) = 0 OR abs(CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.today_price AS DOUBLE) - CAST(p.today_price AS DOUBLE)) / CAST(p.today_price AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS price_pct,
           c.shipping_cost AS current_ship_cost, p.shipping_cost AS previous_ship_cost,
           CASE WHEN CAST(c.shipping_cost AS DOUBLE) IS NULL OR CAST(p.shipping_cost AS DOUBLE) IS NULL OR CAST(p.shipping_cost AS DOUBLE) = 0 OR abs(CAST(c.shipping_cost AS DOUBLE) - CAST(p.shipping_cost AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.shipping_cost AS DOUBLE) - CAST(p.shipping_cost AS DOUBLE)) / CAST(p.shipping_cost AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS ship_cost_pct,
           c.shipping_price AS current_ship_price, p.shipping_price AS previous_ship_price,
           CASE WHEN CAST(c.shipping_price AS DOUBLE) IS NULL OR CAST(p.shipping_price AS DOUBLE) IS NULL OR CAST(p.shipping_price AS DOUBLE) = 0 OR abs(CAST(c.shipping_price AS DOUBLE) - CAST(p.shipping_price AS DOUBLE)) < 1e-10 THEN 0.0 ELSE round(CAST(CAST(((CAST(c.shipping_price AS DOUBLE) - CAST(p.shipping_price AS DOUBLE)) / CAST(p.shipping_price AS DOUBLE) * 100) AS VARCHAR) AS DECIMAL(38,18)), 2)::DOUBLE END AS ship_price_pct,
           CASE WHEN c.total_quantity = 0 AND p.total_quantity <> 0 THEN 1 ELSE 0 END AS out_of_stock,
           CASE WHEN p.total_quantity = 0 AND c.total_quantity <> 0 THEN 1 ELSE 0 END AS back_in_stock
    FROM pws_cur c
    JOIN pws_prev p ON c.manufacturer_id = p.manufacturer_id AND c.mpn = p.mpn
                   AND c.today_vendor_id = p.today_vendor_id AND c.original_vendor_id = p.original_vendor_id
    LEFT JOIN brands b ON b.manufacturer_id = c.manufacturer_id
    LEFT JOIN vnames v ON v.vendor_id = c.today_vendor_id
    LEFT JOIN ptype_groups g ON g.id = c.ptype_group_id
),
inv AS (
    SELECT id, manufacturer_id, brand, mpn, ptype_id, ptype_group_id, group_name, today_vendor_id, vendor_name,
           current_quantity, previous_quantity, quantity_pct, CAST(quantity_pct <> 0 AS INTEGER) AS quantity_mark,
           current_cost, previous_cost, cost_pct, CAST(cost_pct <> 0 AS INTEGER) AS cost_mark,
           current_price, previous_price, price_pct, CAST(price_pct <> 0 AS INTEGER) AS price_mark,
           current_ship_cost, previous_ship_cost, ship_cost_pct, CAST(ship_cost_pct <> 0 AS INTEGER) AS ship_cost_mark,
           current_ship_price, previous_ship_price, ship_price_pct, CAST(ship_price_pct <> 0 AS INTEGER) AS ship_price_mark,
           CAST(out_of_stock AS INTEGER) AS out_of_stock, CAST(back_in_stock AS INTEGER) AS back_in_stock
    FROM inv_raw
),
parts AS (
    SELECT DISTINCT f.manufacturer_id, f.sku AS mpn
    FROM catalog_fitments f
    WHERE f.vehicle_id IN (SELECT catalog_vehicle_id FROM vehicle_domains WHERE domain = 'www.gearline.example')
),
scoped AS (
    SELECT DISTINCT d.*, 'www.gearline.example' AS domain
    FROM inv d
    WHERE EXISTS (SELECT 1 FROM parts p WHERE p.manufacturer_id = d.manufacturer_id AND p.mpn = d.mpn)
),
top_brand_lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, loaded_at
    FROM revenue_lines
    WHERE order_type = 'Saled_order' AND order_date >= DATE '2026-03-20' - 30
),
top_brand_rev AS (
    SELECT b.manufacturer_id, t.brand, sum(t.gross_revenue) AS gross
    FROM top_brand_lines t LEFT JOIN brands b ON b.manufacturer = t.brand
    GROUP BY b.manufacturer_id, t.brand
),
top_brand AS (
    SELECT * FROM top_brand_rev ORDER BY gross DESC NULLS LAST, brand ASC NULLS LAST, manufacturer_id ASC NULLS LAST LIMIT 100
),
live AS (
    SELECT * FROM product_versions WHERE version = (SELECT max(version) FROM product_versions)
),
rate_counts AS (
    SELECT domain, manufacturer_id, brand, count(DISTINCT mpn) AS mpn_changed, sum(back_in_stock) AS s_back_in_stock, sum(out_of_stock) AS s_out_of_stock, sum(cost_mark) AS s_cost_mark, sum(price_mark) AS s_price_mark, sum(ship_cost_mark) AS s_ship_cost_mark, sum(ship_price_mark) AS s_ship_price_mark
    FROM scoped GROUP BY domain, manufacturer_id, brand
),
sizes AS (SELECT manufacturer_id AS size_key, count(DISTINCT mpn) AS total_mpn FROM live GROUP BY manufacturer_id),
rates AS (
    SELECT domain, CASE WHEN r.manufacturer_id IN (SELECT manufacturer_id FROM top_brand WHERE manufacturer_id IS NOT NULL) THEN 'Yes' ELSE 'No' END AS top_flag, r.manufacturer_id, r.brand, s.total_mpn, r.mpn_changed, CASE WHEN (s_back_in_stock) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_back_in_stock) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS back_in_stock_rate, CASE WHEN (s_out_of_stock) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_out_of_stock) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS out_of_stock_rate, CASE WHEN (s_cost_mark) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_cost_mark) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS cost_rate, CASE WHEN (s_price_mark) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_price_mark) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS price_rate, CASE WHEN (s_ship_cost_mark) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_ship_cost_mark) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS ship_cost_rate, CASE WHEN (s_ship_price_mark) IS NULL OR (mpn_changed) IS NULL OR (mpn_changed) = 0 THEN NULL ELSE (((s_ship_price_mark) * 20000 + (mpn_changed)) // (2 * (mpn_changed)))::DOUBLE / 100 END AS ship_price_rate
    FROM rate_counts r LEFT JOIN sizes s ON s.size_key = r.manufacturer_id
),
alerts AS (
    SELECT * FROM rates WHERE coalesce(back_in_stock_rate >= 5, false) OR coalesce(out_of_stock_rate >= 5, false) OR coalesce(cost_rate >= 5, false) OR coalesce(price_rate >= 5, false) OR coalesce(ship_cost_rate >= 5, false) OR coalesce(ship_price_rate >= 5, false)
)
SELECT * FROM alerts ORDER BY CASE WHEN top_flag = 'Yes' THEN 0 ELSE 1 END, manufacturer_id
