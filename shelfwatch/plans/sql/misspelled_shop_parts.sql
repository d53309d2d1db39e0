-- misspelled_shop_parts: reference result in DuckDB SQL over the input tables (views named after them).
WITH listed AS (
    SELECT DISTINCT f.manufacturer_id, f.sku
    FROM catalog_fitments f
    WHERE f.vehicle_id IN (SELECT catalog_vehicle_id FROM vehicle_domains WHERE domain = 'www.gearline.example')
),
parts AS (
    SELECT DISTINCT manufacturer_id, mpn FROM product_versions
    WHERE version = (SELECT max(version) FROM product_versions) AND forsale <> 'no' AND manufacturer_id IS NOT NULL AND mpn IS NOT NULL
)
SELECT 'www.gearline.example' AS domain, p.manufacturer_id, b.manufacturer AS brand, p.mpn, l.sku
FROM parts p
JOIN listed l ON l.manufacturer_id = p.manufacturer_id
     AND translate(trim(l.sku, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') = translate(trim(p.mpn, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
LEFT JOIN brands b ON b.manufacturer_id = p.manufacturer_id
WHERE NOT EXISTS (SELECT 1 FROM listed x WHERE x.manufacturer_id = p.manufacturer_id AND x.sku = p.mpn)
