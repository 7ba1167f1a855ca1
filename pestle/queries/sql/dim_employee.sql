SELECT e.k AS employee_key, e.employee_id, coalesce(e.full_name, 'N/A') AS full_name, coalesce(e.role, 'N/A') AS role,
       coalesce(t.k, -1) AS territory_key, coalesce(e.line, 'N/A') AS line, coalesce(m.k, -1) AS manager_key,
       e.hire_date, e.is_active, e.created_at
FROM keyed_employees e LEFT JOIN keyed_employees m ON m.employee_id = e.manager_id
LEFT JOIN member_lists t ON t.dimension = 'dim_territory' AND t.id = trim(e.territory, ' ')
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', -1, 'N/A', -1, NULL, false, NULL
