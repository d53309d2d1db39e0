-- trailing_sales: reference result in DuckDB SQL over the input tables (views named after them).
WITH recent_lines AS (
    SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, loaded_at
    FROM revenue_lines
    WHERE order_type = 'Sale' AND order_date >= DATE '2026-03-20' - 30
)
SELECT line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type, timezone('UTC', loaded_at) AS loaded_at FROM recent_lines
