SELECT w.k AS warehouse_key, warehouse_id, coalesce(w.name, 'N/A') AS name,
       coalesce(warehouse_code, 'N/A') AS warehouse_code, coalesce(warehouse_type, 'N/A') AS warehouse_type,
       coalesce(account_key, -1) AS owner_account_key, coalesce(r.k, -1) AS region_key, coalesce(t.k, -1) AS city_key,
       created_at
FROM keyed_warehouses w LEFT JOIN accounts ON customer_id = owner_customer_id
LEFT JOIN regions r ON r.id = trim(w.region, ' ')
LEFT JOIN cities t ON t.region = coalesce(nullif(trim(w.region, ' '), ''), 'N/A') AND t.city = trim(w.city, ' ')
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', -1, -1, -1, NULL
