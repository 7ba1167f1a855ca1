SELECT table_name, count(size) AS keys_affected, sum(size)::BIGINT AS rows_affected
FROM unnest(['products', 'sales_orders', 'inventory_movements', 'doctor_visits', 'prescriptions', 'adverse_events',
             'customers', 'doctors']) AS names(table_name)
LEFT JOIN (
    SELECT 'products' AS counted, count(*) AS size FROM products GROUP BY product_id
    UNION ALL SELECT 'sales_orders', count(*) FROM sales_orders GROUP BY order_line_id
    UNION ALL SELECT 'inventory_movements', count(*) FROM inventory_movements GROUP BY movement_id
    UNION ALL SELECT 'doctor_visits', count(*) FROM doctor_visits GROUP BY visit_id
    UNION ALL SELECT 'prescriptions', count(*) FROM prescriptions GROUP BY prescription_id
    UNION ALL SELECT 'adverse_events', count(*) FROM adverse_events GROUP BY ae_id
    UNION ALL SELECT 'customers', count(DISTINCT customer_id) FROM customers
        WHERE edrpou IS NOT NULL GROUP BY rtrim(edrpou, ' ')
    UNION ALL SELECT 'doctors', count(DISTINCT doctor_id) FROM doctors
        GROUP BY rtrim(last_name, ' '), rtrim(first_name, ' '), rtrim(middle_name, ' '), rtrim(city, ' ')
) ON counted = table_name AND size > 1
GROUP BY table_name
