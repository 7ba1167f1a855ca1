SELECT movement_id, coalesce(reference_document, 'N/A') AS reference_document, movement_date,
       coalesce(date_key, -1) AS date_key, coalesce(w.k, -1) AS warehouse_ref_key, coalesce(p.k, -1) AS product_ref_key,
       coalesce(e.k, -1) AS employee_ref_key, coalesce(t.k, -1) AS movement_type_key,
       quantity::DECIMAL(18, 3) AS quantity, signed_qty::DECIMAL(18, 3) AS quantity_signed,
       coalesce(abs(m.quantity::BIGINT) > 100000, false) AS is_qty_outlier, is_src_duplicate, m.updated_at
FROM movements m LEFT JOIN keyed_warehouses w USING (warehouse_id) LEFT JOIN keyed_products p USING (product_id)
LEFT JOIN keyed_employees e USING (employee_id)
LEFT JOIN member_lists t ON t.dimension = 'ref_movement_type' AND t.id = trim(movement_type, ' ')
