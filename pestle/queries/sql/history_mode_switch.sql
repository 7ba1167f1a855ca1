WITH snapshots AS (
    SELECT load_time, customer_id,
           {'name': coalesce(name, 'N/A'), 'edrpou': coalesce(nullif(trim(edrpou, ' '), ''), 'N/A'),
            'chain_name': coalesce(nullif(trim(chain_name, ' '), ''), 'N/A'),
            'region': coalesce(nullif(trim(region, ' '), ''), 'N/A'),
            'city': coalesce(nullif(trim(city, ' '), ''), 'N/A'),
            'duplicate_cnt': duplicate_cnt, 'created_at': created_at, 'is_active': coalesce(is_active, true),
            'type': coalesce(customer_type, 'N/A'), 'address': coalesce(address, 'N/A')} AS state
    FROM customer_snapshots WHERE customer_id = golden_id),
states AS (
    SELECT customer_id, row_number() OVER (ORDER BY min(load_time), customer_id) AS first_key,
           any_value(state) FILTER (load_time = TIMESTAMP '2025-01-01') AS oldest,
           any_value(state) FILTER (load_time = TIMESTAMP '2026-01-01') AS switched,
           any_value(state) FILTER (load_time = TIMESTAMP '2026-08-15') AS newest
    FROM snapshots GROUP BY customer_id),
members AS (
    SELECT first_key AS account_key, customer_id,
           if(oldest IS NOT DISTINCT FROM switched, TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01') AS start_date,
           newest IS NULL AS is_deleted,
           if(newest IS DISTINCT FROM switched, TIMESTAMP '2026-08-15', NULL) AS modified_at,
           coalesce(newest, switched) AS state
    FROM states WHERE switched IS NOT NULL
    UNION ALL
    SELECT (SELECT count(coalesce(oldest, switched)) FROM states) + row_number() OVER (ORDER BY customer_id),
           customer_id, TIMESTAMP '2026-08-15', false, NULL, newest
    FROM states WHERE switched IS NULL AND newest IS NOT NULL)
SELECT account_key, customer_id, start_date, NULL::TIMESTAMP AS end_date, is_deleted, modified_at,
       state.name, state.edrpou, state.chain_name, state.region, state.city, state.duplicate_cnt
FROM members
UNION ALL SELECT -1, 'N/A', TIMESTAMP '2000-01-01', NULL, false, NULL, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 0
