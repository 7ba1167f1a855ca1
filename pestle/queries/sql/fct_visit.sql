SELECT visit_id, visit_date, coalesce(date_key, -1) AS date_key, coalesce(d.k, -1) AS doctor_ref_key,
       coalesce(e.k, -1) AS employee_ref_key, coalesce(p.k, -1) AS product_ref_key,
       coalesce(t.k, -1) AS activity_type_key,
       duration_min, samples_qty, 1 AS visit_cnt, is_src_duplicate, v.updated_at
FROM visits v LEFT JOIN keyed_doctors d USING (doctor_id) LEFT JOIN keyed_employees e USING (employee_id)
LEFT JOIN keyed_products p USING (product_id)
LEFT JOIN member_lists t ON t.dimension = 'dim_activity_type' AND t.id = trim(activity_type, ' ')
