SELECT 'init' AS load_id, object_name, upper(object_name[1]) || object_name[2:3] AS object_type, load_level,
       members + if(object_name LIKE 'fct%', 0, 1) AS row_cnt, 'Success' AS status
FROM (
    SELECT dimension AS object_name, if(dimension = 'dim_facility', 3, 1) AS load_level, count(id) AS members
    FROM unnest(['dim_activity_type', 'dim_ae_outcome', 'dim_ae_seriousness', 'dim_report_source', 'dim_chain',
                 'dim_manufacturer', 'dim_region', 'dim_specialty', 'dim_territory', 'ref_movement_type',
                 'dim_facility']) AS names(dimension)
    LEFT JOIN member_lists USING (dimension) GROUP BY dimension
    UNION ALL SELECT 'dim_legal_entity', 1, count(DISTINCT firm) FROM keyed_customers
    UNION ALL SELECT 'dim_city', 2, count(*) FROM cities
    UNION ALL SELECT 'dim_employee', 2, count(*) FROM last_employees
    UNION ALL SELECT 'dim_product', 2, count(*) FROM last_products
    UNION ALL SELECT 'dim_client_account', 3, count(DISTINCT golden_id) FROM keyed_customers
    UNION ALL SELECT 'ref_employee', 3, count(*) FROM last_employees
    UNION ALL SELECT 'ref_product', 3, count(*) FROM last_products
    UNION ALL SELECT 'dim_doctor', 4, count(DISTINCT golden_id) FROM keyed_doctors
    UNION ALL SELECT 'ref_client_account', 4, count(*) FROM last_customers
    UNION ALL SELECT 'dim_warehouse', 5, count(*) FROM last_warehouses
    UNION ALL SELECT 'ref_doctor', 5, count(*) FROM last_doctors
    UNION ALL SELECT 'ref_warehouse', 6, count(*) FROM last_warehouses
    UNION ALL SELECT 'fct_adverse_event', 6, count(*) FROM case_versions
    UNION ALL SELECT 'fct_prescription', 6, count(*) FROM scripts
    UNION ALL SELECT 'fct_visit', 6, count(*) FROM visits
    UNION ALL SELECT 'fct_inventory_movement', 7, count(*) FROM movements
    UNION ALL SELECT 'fct_sales', 7, count(*) FROM lines)
