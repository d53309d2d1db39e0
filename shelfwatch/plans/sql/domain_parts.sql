-- domain_parts: reference result in DuckDB SQL over the input tables (views named after them).
WITH parts AS (
    SELECT DISTINCT f.manufacturer_id, f.sku AS mpn
    FROM catalog_fitments f
    WHERE f.vehicle_id IN (SELECT catalog_vehicle_id FROM vehicle_domains WHERE domain = 'www.gearline.example')
)
SELECT manufacturer_id, mpn, 'www.gearline.example' AS domain FROM parts
