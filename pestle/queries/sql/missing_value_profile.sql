SELECT table_name, column_name, max(filled) OVER (PARTITION BY table_name) AS total_rows,
       total_rows - filled AS null_rows,
       CASE column_name
           WHEN 'barcode' THEN (SELECT count(*) FROM products WHERE NOT regexp_full_match(barcode, '\s*[+-]?\d+\s*'))
           WHEN 'edrpou' THEN (SELECT count(*) FROM customers WHERE NOT regexp_full_match(edrpou, '\s*[+-]?\d+\s*'))
           WHEN 'tax_id' THEN (SELECT count(*) FROM customers WHERE NOT regexp_full_match(tax_id, '\s*[+-]?\d+\s*'))
       END AS not_numeric_rows
FROM (
    SELECT 'products', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM products) ON *)
    UNION ALL SELECT 'customers', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM customers) ON *)
    UNION ALL SELECT 'doctors', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM doctors) ON *)
    UNION ALL SELECT 'employees', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM employees) ON *)
    UNION ALL SELECT 'warehouses', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM warehouses) ON *)
    UNION ALL SELECT 'sales_orders', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM sales_orders) ON *)
    UNION ALL SELECT 'inventory_movements', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM inventory_movements) ON *)
    UNION ALL SELECT 'doctor_visits', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM doctor_visits) ON *)
    UNION ALL SELECT 'prescriptions', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM prescriptions) ON *)
    UNION ALL SELECT 'adverse_events', * FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM adverse_events) ON *)
) AS counts(table_name, column_name, filled)
