-- revenue_by_brand_name: reference result in DuckDB SQL over the input tables (views named after them).
WITH top_brand_lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, loaded_at
    FROM revenue_lines
    WHERE order_type = 'Sale' AND order_date >= DATE '2026-03-20' - 30
),
top_brand_rev AS (
    SELECT b.manufacturer_id, t.brand, sum(t.gross_revenue) AS gross
    FROM top_brand_lines t LEFT JOIN brands b ON b.manufacturer = t.brand
    GROUP BY b.manufacturer_id, t.brand
),
top_brand AS (
    SELECT * FROM top_brand_rev ORDER BY gross DESC NULLS LAST, brand ASC NULLS LAST, manufacturer_id ASC NULLS LAST LIMIT 20
)
SELECT manufacturer_id, brand, CAST(gross AS DECIMAL(28,2)) AS gross FROM top_brand_rev
