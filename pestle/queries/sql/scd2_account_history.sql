WITH snapshots AS (
    SELECT load_time, customer_id,
           {'name': coalesce(name, 'N/A'), 'edrpou': coalesce(nullif(trim(edrpou, ' '), ''), 'N/A'),
            'chain_name': coalesce(nullif(trim(chain_name, ' '), ''), 'N/A'),
            'region': coalesce(nullif(trim(region, ' '), ''), 'N/A'),
            'city': coalesce(nullif(trim(city, ' '), ''), 'N/A'),
            'duplicate_cnt': duplicate_cnt, 'created_at': created_at, 'is_active': coalesce(is_active, true),
            'type': coalesce(customer_type, 'N/A'), 'address': coalesce(address, 'N/A')} AS state
    FROM customer_snapshots WHERE customer_id = golden_id),
events AS (
    SELECT * FROM (SELECT customer_id, min(load_time) AS first_load,
                          row_number() OVER (ORDER BY min(load_time), customer_id) AS account_key
                   FROM snapshots GROUP BY customer_id)
    JOIN loads ON load_time >= first_load LEFT JOIN snapshots USING (customer_id, load_time)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_time))
SELECT account_key, customer_id, load_time AS start_date, lead(load_time) OVER later AS end_date,
       lead(state IS NULL, 1, false) OVER later AS is_deleted,
       state.name, state.edrpou, state.chain_name, state.region, state.city, state.duplicate_cnt
FROM events WINDOW later AS (PARTITION BY customer_id ORDER BY load_time) QUALIFY state IS NOT NULL
UNION ALL SELECT -1, 'N/A', TIMESTAMP '2000-01-01', NULL, false, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 0
