WITH known AS (
    SELECT dimension, id FROM member_lists
    UNION ALL SELECT 'customer', customer_id FROM last_customers UNION ALL SELECT 'product', product_id
    FROM last_products
    UNION ALL SELECT 'employee', employee_id FROM last_employees UNION ALL SELECT 'doctor', doctor_id FROM last_doctors
    UNION ALL SELECT 'warehouse', warehouse_id FROM last_warehouses),
links(fact_name, dimensions) AS (
    VALUES ('fct_sales', ['customer', 'warehouse', 'product', 'employee']),
           ('fct_inventory_movement', ['warehouse', 'product', 'employee', 'ref_movement_type']),
           ('fct_visit', ['doctor', 'employee', 'product', 'dim_activity_type']),
           ('fct_prescription', ['doctor', 'product', 'employee']),
           ('fct_adverse_event',
            ['product', 'doctor', 'dim_ae_seriousness', 'dim_ae_outcome', 'dim_report_source', 'dim_region'])),
pointers(fact_name, ids) AS (
    SELECT 'fct_sales', [customer_id, warehouse_id, product_id, employee_id] FROM lines
    UNION ALL SELECT 'fct_inventory_movement', [warehouse_id, product_id, employee_id, trim(movement_type, ' ')]
    FROM movements
    UNION ALL SELECT 'fct_visit', [doctor_id, employee_id, product_id, trim(activity_type, ' ')] FROM visits
    UNION ALL SELECT 'fct_prescription', [doctor_id, product_id, entered_by_employee_id] FROM scripts
    UNION ALL SELECT 'fct_adverse_event', [product_id, reporter_doctor_id, trim(seriousness, ' '), trim(outcome, ' '),
                                           trim(report_source, ' '), trim(region, ' ')] FROM case_versions)
SELECT fact_name, if(contains(l.dimension, '_'), replace(l.dimension[5:], 'ae_', ''), l.dimension || '_ref') || '_key'
    AS key_name,
       count(ids) AS total_rows, count(ids) - count(ids[place]) AS missing_rows,
       count(ids[place]) - count(id) AS unmatched_rows
FROM (SELECT fact_name, unnest(dimensions) AS dimension, generate_subscripts(dimensions, 1) AS place FROM links) l
LEFT JOIN pointers USING (fact_name) LEFT JOIN known ON known.dimension = l.dimension AND id = ids[place]
GROUP BY ALL
