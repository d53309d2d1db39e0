-- catalog_size_by_brand: reference result in DuckDB SQL over the input tables (views named after them).
WITH live AS (
    SELECT * FROM product_versions WHERE version = (SELECT max(version) FROM product_versions)
)
SELECT l.manufacturer_id, b.manufacturer AS brand, count(DISTINCT l.mpn) AS total_mpn
FROM live l LEFT JOIN brands b ON b.manufacturer_id = l.manufacturer_id
GROUP BY l.manufacturer_id, b.manufacturer
