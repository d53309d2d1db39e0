-- revenue_lines_load: reference result in DuckDB SQL over the input tables (views named after them).
SELECT DISTINCT ON (line_id) line_id, order_no, order_date, brand, vendor, mpn, gross_revenue, order_type,
       timezone('UTC', loaded_at) AS loaded_at
FROM revenue_lines
