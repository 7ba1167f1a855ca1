SELECT 'gold-2' AS load_id, object_name, if(load_level = 1, 'Dim', 'Agg') AS object_type, load_level,
       members + if(load_level = 1, 1, 0) AS row_cnt, 'Success' AS status
FROM (
    SELECT 'gold_dim_date' AS object_name, 1 AS load_level, count(*) AS members FROM days
    UNION ALL SELECT 'gold_dim_product', 1, count(*) FROM last_products
    UNION ALL SELECT 'gold_dim_client_account', 1, count(DISTINCT golden_id) FROM keyed_customers
    UNION ALL SELECT 'gold_dim_doctor', 1, count(DISTINCT golden_id) FROM keyed_doctors
    UNION ALL SELECT 'gold_dim_employee', 1, count(*) FROM last_employees
    UNION ALL SELECT 'gold_dim_warehouse', 1, count(*) FROM last_warehouses
    UNION ALL SELECT 'agg_sales_daily', 2, count(DISTINCT (
            day, p.k, account_key, e.k, w.k, list_position(['UAH', 'USD', 'EUR'], trim(currency, ' ')),
            list_position(['NEW', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURN'], trim(status, ' '))))
        FROM lines LEFT JOIN keyed_products p USING (product_id) LEFT JOIN accounts USING (customer_id)
        LEFT JOIN keyed_employees e USING (employee_id) LEFT JOIN keyed_warehouses w USING (warehouse_id)
    UNION ALL SELECT 'agg_sales_monthly', 2,
            count(DISTINCT (month_start, p.k, e.k, coalesce(region, 'N/A'), coalesce(account_type, 'N/A')))
        FROM lines LEFT JOIN keyed_products p USING (product_id) LEFT JOIN accounts USING (customer_id)
        LEFT JOIN keyed_employees e USING (employee_id) WHERE day IS NOT NULL
    UNION ALL SELECT 'agg_visit_monthly', 2, count(DISTINCT (
            month_start, p.k, e.k, coalesce(region, 'N/A'), coalesce(specialty, 'N/A'),
            coalesce(nullif(trim(activity_type, ' '), ''), 'N/A')))
        FROM visits LEFT JOIN keyed_products p USING (product_id) LEFT JOIN people USING (doctor_id)
        LEFT JOIN keyed_employees e USING (employee_id) WHERE day IS NOT NULL
    UNION ALL SELECT 'agg_prescription_monthly', 2,
            count(DISTINCT (month_start, k, coalesce(region, 'N/A'), coalesce(specialty, 'N/A')))
        FROM scripts LEFT JOIN keyed_products USING (product_id) LEFT JOIN people USING (doctor_id)
        WHERE day IS NOT NULL
    UNION ALL SELECT 'agg_inventory_monthly', 2, count(DISTINCT (month_start, p.k, w.k))
        FROM movements LEFT JOIN keyed_products p USING (product_id) LEFT JOIN keyed_warehouses w USING (warehouse_id)
        WHERE day IS NOT NULL
    UNION ALL SELECT 'agg_adverse_event_monthly', 2, count(DISTINCT (
            month_start, k, coalesce(nullif(trim(seriousness, ' '), ''), 'N/A'),
            coalesce(nullif(trim(region, ' '), ''), 'N/A')))
        FROM case_versions LEFT JOIN keyed_products USING (product_id) WHERE day IS NOT NULL
    UNION ALL SELECT 'agg_promo_effect_monthly', 3, count(*) FROM promo_effect)
