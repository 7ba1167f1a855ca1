SELECT k AS doctor_ref_key, doctor_id, full_name AS raw_full_name, coalesce(lpu_name, 'N/A') AS raw_lpu_name,
       doctor_id = golden_id AS is_golden, doctor_key
FROM keyed_doctors
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', false, -1
