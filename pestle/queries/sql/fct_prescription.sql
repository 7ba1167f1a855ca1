SELECT prescription_id, prescription_date, coalesce(date_key, -1) AS date_key, coalesce(d.k, -1) AS doctor_ref_key,
       coalesce(p.k, -1) AS product_ref_key, coalesce(e.k, -1) AS employee_ref_key,
       patients_count, prescriptions_count, is_src_duplicate, s.updated_at
FROM scripts s LEFT JOIN keyed_doctors d USING (doctor_id) LEFT JOIN keyed_products p USING (product_id)
LEFT JOIN keyed_employees e ON e.employee_id = entered_by_employee_id
