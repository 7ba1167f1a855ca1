SELECT k AS warehouse_key, warehouse_id, coalesce(name, 'N/A') AS name,
       coalesce(warehouse_code, 'N/A') AS warehouse_code,
       coalesce(warehouse_type, 'N/A') AS warehouse_type, coalesce(account_name, 'N/A') AS owner_account_name,
       coalesce(nullif(trim(w.region, ' '), ''), 'N/A') AS region, coalesce(nullif(trim(city, ' '), ''), 'N/A') AS city
FROM keyed_warehouses w LEFT JOIN accounts ON customer_id = owner_customer_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A'
