-- revenue_by_vendor_name: reference result in DuckDB SQL over the input tables (views named after them).
WITH top_vendor_lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, loaded_at
    FROM revenue_lines
    WHERE order_type = 'Sale' AND order_date >= DATE '2026-03-20' - 30
),
top_vendor_rev AS (
    SELECT a.vendor_id, t.vendor, sum(t.gross_revenue) AS gross
    FROM top_vendor_lines t
    LEFT JOIN (SELECT DISTINCT vendor_id, sales_name FROM vendor_accounts WHERE sales_name IS NOT NULL) a
           ON a.sales_name = t.vendor
    GROUP BY a.vendor_id, t.vendor
),
top_vendor AS (
    SELECT * FROM top_vendor_rev ORDER BY gross DESC NULLS LAST, vendor ASC NULLS LAST, vendor_id ASC NULLS LAST LIMIT 20
)
SELECT vendor_id, vendor, CAST(gross AS DECIMAL(28,2)) AS gross FROM top_vendor_rev
