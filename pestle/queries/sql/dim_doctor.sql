SELECT doctor_key, doctor_id, full_name, coalesce(last_name, 'N/A') AS last_name,
       coalesce(first_name, 'N/A') AS first_name, coalesce(middle_name, 'N/A') AS middle_name,
       coalesce(s.k, -1) AS specialty_key, coalesce(f.k, -1) AS facility_key, coalesce(r.k, -1) AS region_key,
       coalesce(t.k, -1) AS city_key, coalesce(segment, 'N') AS segment, target_flag, duplicate_cnt, created_at
FROM keyed_doctors d
LEFT JOIN member_lists s ON s.dimension = 'dim_specialty' AND s.id = upper(trim(specialty, ' '))
LEFT JOIN member_lists f ON f.dimension = 'dim_facility' AND f.id = upper(trim(lpu_name, ' '))
LEFT JOIN regions r ON r.id = trim(d.region, ' ')
LEFT JOIN cities t ON t.region = coalesce(nullif(trim(d.region, ' '), ''), 'N/A') AND t.city = trim(d.city, ' ')
WHERE doctor_id = golden_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', -1, -1, -1, -1, 'N', false, 0, NULL
