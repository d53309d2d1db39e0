-- unmapped_sales_names: reference result in DuckDB SQL over the input tables (views named after them).
WITH recent_lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, loaded_at
    FROM revenue_lines
    WHERE order_type = 'Sale' AND order_date >= DATE '2026-03-20' - 30
)
SELECT 'brand' AS kind, t.brand AS name, count(DISTINCT t.line_id) AS lines, CAST(sum(t.gross_revenue) AS DECIMAL(28,2)) AS gross
FROM recent_lines t
WHERE NOT EXISTS (SELECT 1 FROM brands b WHERE b.manufacturer = t.brand)
GROUP BY t.brand
UNION ALL
SELECT 'vendor' AS kind, t.vendor AS name, count(DISTINCT t.line_id) AS lines, CAST(sum(t.gross_revenue) AS DECIMAL(28,2)) AS gross
FROM recent_lines t
WHERE NOT EXISTS (SELECT 1 FROM vendor_accounts a WHERE a.sales_name = t.vendor)
GROUP BY t.vendor
