SELECT 'ref_product' AS map_name, k AS ref_key, product_id AS source_id, 1::BIGINT AS src_system_key,
       coalesce(brand_name, 'N/A') AS raw_name, coalesce(sku_code, 'N/A') AS raw_sku_code, k AS target_key
FROM keyed_products
UNION ALL SELECT 'ref_employee', k, employee_id, 1, coalesce(full_name, 'N/A'), NULL, k FROM keyed_employees
UNION ALL SELECT 'ref_warehouse', k, warehouse_id, 1, coalesce(name, 'N/A'), NULL, k FROM keyed_warehouses
UNION ALL SELECT 'ref_product', -1, 'N/A', -1, 'N/A', 'N/A', -1
UNION ALL SELECT 'ref_employee', -1, 'N/A', -1, 'N/A', NULL, -1
UNION ALL SELECT 'ref_warehouse', -1, 'N/A', -1, 'N/A', NULL, -1
