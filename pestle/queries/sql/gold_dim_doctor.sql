SELECT d.doctor_key, doctor_id, full_name, p.specialty, coalesce(f.name, 'N/A') AS facility, p.region,
       coalesce(nullif(trim(city, ' '), ''), 'N/A') AS city, coalesce(segment, 'N') AS segment, target_flag
FROM keyed_doctors d JOIN people p USING (doctor_id)
LEFT JOIN member_lists f ON f.dimension = 'dim_facility' AND f.id = upper(trim(lpu_name, ' '))
WHERE doctor_id = golden_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N', false
