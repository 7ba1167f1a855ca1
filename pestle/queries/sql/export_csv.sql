SELECT * REPLACE (
    nullif(visit_id, '') AS visit_id, nullif(doctor_id, '') AS doctor_id, nullif(employee_id, '') AS employee_id,
    nullif(product_id, '') AS product_id, nullif(activity_type, '') AS activity_type, nullif(notes, '') AS notes)
FROM doctor_visits
