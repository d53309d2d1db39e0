-- catalog_size_by_vendor: reference result in DuckDB SQL over the input tables (views named after them).
WITH live AS (
    SELECT * FROM product_versions WHERE version = (SELECT max(version) FROM product_versions)
),
vnames AS (
    SELECT vendor_id, max(vendor_name) AS vendor_name FROM vendor_accounts GROUP BY vendor_id
)
SELECT l.today_vendor_id, v.vendor_name, count(DISTINCT l.mpn) AS total_mpn
FROM live l LEFT JOIN vnames v ON v.vendor_id = l.today_vendor_id
GROUP BY l.today_vendor_id, v.vendor_name
