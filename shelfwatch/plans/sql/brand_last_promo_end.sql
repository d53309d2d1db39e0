-- brand_last_promo_end: reference result in DuckDB SQL over the input tables (views named after them).
WITH live AS (
    SELECT * FROM product_versions WHERE version = (SELECT max(version) FROM product_versions)
),
pvnames AS (
    SELECT vendor_id, max(vendor_name) AS vendor_name FROM vendor_accounts GROUP BY vendor_id
),
owners AS (SELECT DISTINCT id, manufacturer_id, today_vendor_id FROM live),
promo_ent AS (
    SELECT pr.promo_id, pr.product_id, o.manufacturer_id, b.manufacturer AS brand, o.today_vendor_id, v.vendor_name,
           pr.start_date, pr.end_date
    FROM promotions pr
    LEFT JOIN owners o ON o.id = pr.product_id
    LEFT JOIN brands b ON b.manufacturer_id = o.manufacturer_id
    LEFT JOIN pvnames v ON v.vendor_id = o.today_vendor_id
)
SELECT manufacturer_id, max(brand) AS brand, timezone('UTC', max(end_date)) AS last_promo_end
FROM promo_ent GROUP BY manufacturer_id
