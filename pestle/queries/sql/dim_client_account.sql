SELECT account_key, customer_id, coalesce(c.name, 'N/A') AS name, coalesce(customer_type, 'N/A') AS customer_type,
       coalesce(h.k, -1) AS chain_key, coalesce(f.k, -1) AS legal_entity_key, coalesce(r.k, -1) AS region_key,
       coalesce(t.k, -1) AS city_key, coalesce(address, 'N/A') AS address, is_active, duplicate_cnt, created_at
FROM keyed_customers c
LEFT JOIN (SELECT firm, row_number() OVER (ORDER BY firm NULLS LAST) AS k FROM keyed_customers
           GROUP BY firm) f USING (firm)
LEFT JOIN member_lists h ON h.dimension = 'dim_chain' AND h.id = trim(chain_name, ' ')
LEFT JOIN regions r ON r.id = trim(c.region, ' ')
LEFT JOIN cities t ON t.region = coalesce(nullif(trim(c.region, ' '), ''), 'N/A') AND t.city = trim(c.city, ' ')
WHERE customer_id = golden_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', -1, -1, -1, -1, 'N/A', false, 0, NULL
