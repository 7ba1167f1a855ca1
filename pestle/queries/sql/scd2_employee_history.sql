WITH snapshots AS (
    SELECT *, dense_rank() OVER (ORDER BY first_load, employee_id) AS employee_key
    FROM (SELECT *, min(load_time) OVER (PARTITION BY employee_id) AS first_load
          FROM employees JOIN loads ON updated_at < horizon
          QUALIFY row_number() OVER (PARTITION BY load_time, employee_id ORDER BY updated_at DESC, row_id DESC) = 1)),
versions AS (
    SELECT e.employee_key, e.employee_id, e.load_time,
           {'full_name': coalesce(e.full_name, 'N/A'), 'role': coalesce(e.role, 'N/A'), 'line': coalesce(e.line, 'N/A'),
            'territory': coalesce(nullif(trim(e.territory, ' '), ''), 'N/A'),
            'manager_key': coalesce(m.employee_key, -1),
            'hired': coalesce(e.hire_date, DATE '1900-01-01'), 'active': coalesce(e.is_active, true),
            'created_at': e.created_at} AS state
    FROM snapshots e LEFT JOIN snapshots m ON m.load_time = e.load_time AND m.employee_id = e.manager_id
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY e.employee_id ORDER BY e.load_time))
SELECT employee_key, employee_id, load_time AS start_date,
       lead(load_time) OVER (PARTITION BY employee_id ORDER BY load_time) AS end_date,
       state.full_name, state.role, state.territory, state.manager_key
FROM versions
UNION ALL SELECT -1, 'N/A', TIMESTAMP '2000-01-01', NULL, 'N/A', 'N/A', 'N/A', -1
