WITH checks AS (
    SELECT 'sales_orders.customer_id' AS relationship, count(*) AS total_rows, count(customer_id) AS filled,
           count(k) AS matched FROM sales_orders LEFT JOIN keyed_customers USING (customer_id)
    UNION ALL SELECT 'sales_orders.product_id', count(*), count(product_id), count(k)
        FROM sales_orders LEFT JOIN keyed_products USING (product_id)
    UNION ALL SELECT 'sales_orders.warehouse_id', count(*), count(warehouse_id), count(k)
        FROM sales_orders LEFT JOIN keyed_warehouses USING (warehouse_id)
    UNION ALL SELECT 'sales_orders.employee_id', count(*), count(employee_id), count(k)
        FROM sales_orders LEFT JOIN keyed_employees USING (employee_id)
    UNION ALL SELECT 'inventory_movements.warehouse_id', count(*), count(warehouse_id), count(k)
        FROM inventory_movements LEFT JOIN keyed_warehouses USING (warehouse_id)
    UNION ALL SELECT 'inventory_movements.product_id', count(*), count(product_id), count(k)
        FROM inventory_movements LEFT JOIN keyed_products USING (product_id)
    UNION ALL SELECT 'doctor_visits.doctor_id', count(*), count(doctor_id), count(k)
        FROM doctor_visits LEFT JOIN keyed_doctors USING (doctor_id)
    UNION ALL SELECT 'doctor_visits.employee_id', count(*), count(employee_id), count(k)
        FROM doctor_visits LEFT JOIN keyed_employees USING (employee_id)
    UNION ALL SELECT 'prescriptions.doctor_id', count(*), count(doctor_id), count(k)
        FROM prescriptions LEFT JOIN keyed_doctors USING (doctor_id)
    UNION ALL SELECT 'adverse_events.product_id', count(*), count(product_id), count(k)
        FROM adverse_events LEFT JOIN keyed_products USING (product_id)
    UNION ALL SELECT 'adverse_events.reporter_doctor_id', count(*), count(reporter_doctor_id), count(k)
        FROM adverse_events LEFT JOIN keyed_doctors ON doctor_id = reporter_doctor_id
    UNION ALL SELECT 'warehouses.owner_customer_id', count(*), count(owner_customer_id), count(k)
        FROM warehouses LEFT JOIN keyed_customers ON customer_id = owner_customer_id
    UNION ALL SELECT 'employees.manager_id', count(*), count(e.manager_id), count(k)
        FROM employees e LEFT JOIN keyed_employees m ON m.employee_id = e.manager_id)
SELECT relationship, total_rows, total_rows - filled AS null_keys, filled - matched AS orphan_rows,
       (((orphan_rows * 20000 + total_rows) // nullif(2 * total_rows, 0)) * 0.01)::DECIMAL(5, 2) AS orphan_pct
FROM checks
