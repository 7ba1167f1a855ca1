SELECT table_name, count(row_id) AS total_rows, count(*) FILTER (created_at >= TIMESTAMP '2026-08-01') AS new_rows,
       max(row_id) AS max_row_id
FROM unnest(['products', 'customers', 'doctors', 'employees', 'warehouses', 'sales_orders', 'inventory_movements',
             'doctor_visits', 'prescriptions', 'adverse_events']) AS names(table_name)
LEFT JOIN (
    SELECT 'products' AS table_name, row_id, created_at FROM products
    UNION ALL SELECT 'customers' AS table_name, row_id, created_at FROM customers
    UNION ALL SELECT 'doctors' AS table_name, row_id, created_at FROM doctors
    UNION ALL SELECT 'employees' AS table_name, row_id, created_at FROM employees
    UNION ALL SELECT 'warehouses' AS table_name, row_id, created_at FROM warehouses
    UNION ALL SELECT 'sales_orders' AS table_name, row_id, created_at FROM sales_orders
    UNION ALL SELECT 'inventory_movements' AS table_name, row_id, created_at FROM inventory_movements
    UNION ALL SELECT 'doctor_visits' AS table_name, row_id, created_at FROM doctor_visits
    UNION ALL SELECT 'prescriptions' AS table_name, row_id, created_at FROM prescriptions
    UNION ALL SELECT 'adverse_events' AS table_name, row_id, created_at FROM adverse_events) USING (table_name)
GROUP BY table_name
