SELECT c.k AS city_key, city_id, city AS name, coalesce(r.k, -1) AS region_key
FROM cities c LEFT JOIN regions r ON r.id = c.region
UNION ALL SELECT -1, 'N/A', 'N/A', -1
