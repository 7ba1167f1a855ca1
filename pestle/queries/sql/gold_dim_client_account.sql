SELECT account_key, customer_id, coalesce(name, 'N/A') AS name, coalesce(customer_type, 'N/A') AS customer_type,
       coalesce(nullif(trim(chain_name, ' '), ''), 'N/A') AS chain_name,
       coalesce(if(firm IS NULL, NULL, first_value(c.name) OVER (PARTITION BY firm ORDER BY created_at, customer_id)),
                'N/A') AS legal_entity_name,
       coalesce(firm, 'N/A') AS edrpou, coalesce(nullif(trim(region, ' '), ''), 'N/A') AS region,
       coalesce(nullif(trim(city, ' '), ''), 'N/A') AS city, is_active, duplicate_cnt
FROM keyed_customers c QUALIFY customer_id = golden_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', false, 0
