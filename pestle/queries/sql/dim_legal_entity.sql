SELECT dense_rank() OVER (ORDER BY firm) AS legal_entity_key, firm AS edrpou, coalesce(name, 'N/A') AS name,
       coalesce(tax_id, 'N/A') AS tax_id
FROM keyed_customers WHERE firm IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY firm ORDER BY created_at, customer_id) = 1
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A'
