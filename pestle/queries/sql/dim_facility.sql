SELECT row_number() OVER (ORDER BY facility_id) AS facility_key, facility_id, f.name, coalesce(r.k, -1) AS region_key,
       coalesce(t.k, -1) AS city_key
FROM (SELECT upper(trim(lpu_name, ' ')) AS facility_id, min(trim(lpu_name, ' ')) AS name,
             min(trim(region, ' ')) AS region, min(trim(city, ' ')) AS city
      FROM doctors GROUP BY ALL) f
LEFT JOIN regions r ON r.id = f.region
LEFT JOIN cities t ON t.region = coalesce(nullif(trim(f.region, ' '), ''), 'N/A') AND t.city = f.city
WHERE facility_id NOT IN ('', 'N/A')
UNION ALL SELECT -1, 'N/A', 'N/A', -1, -1
