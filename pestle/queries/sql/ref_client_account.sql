SELECT k AS customer_ref_key, customer_id, coalesce(name, 'N/A') AS raw_name, coalesce(firm, 'N/A') AS raw_edrpou,
       customer_id = golden_id AS is_golden, account_key
FROM keyed_customers
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', false, -1
