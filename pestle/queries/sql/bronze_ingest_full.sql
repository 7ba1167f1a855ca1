SELECT table_name, 'run-2' AS executor_run_id, 'run-2' AS processor_run_id,
       TIMESTAMP '2026-08-15 00:30:15' AS processing_time, TIMESTAMP '2026-08-15 00:30:15' AS business_time,
       count(*) AS row_cnt, width + 4 AS column_cnt, max(row_id) AS max_row_id, max(updated_at) AS max_updated_at
FROM (
    SELECT 'products' AS table_name, 16 AS width, row_id, updated_at FROM products
    UNION ALL SELECT 'customers', 13, row_id, updated_at FROM customers
    UNION ALL SELECT 'doctors', 13, row_id, updated_at FROM doctors
    UNION ALL SELECT 'employees', 11, row_id, updated_at FROM employees
    UNION ALL SELECT 'warehouses', 10, row_id, updated_at FROM warehouses
    UNION ALL SELECT 'sales_orders', 17, row_id, updated_at FROM sales_orders
    UNION ALL SELECT 'inventory_movements', 11, row_id, updated_at FROM inventory_movements
    UNION ALL SELECT 'doctor_visits', 12, row_id, updated_at FROM doctor_visits
    UNION ALL SELECT 'prescriptions', 10, row_id, updated_at FROM prescriptions
    UNION ALL SELECT 'adverse_events', 12, row_id, updated_at FROM adverse_events)
GROUP BY table_name, width
