SELECT e.k AS employee_key, e.employee_id, coalesce(e.full_name, 'N/A') AS full_name, coalesce(e.role, 'N/A') AS role,
       coalesce(nullif(trim(e.territory, ' '), ''), 'N/A') AS territory, coalesce(e.line, 'N/A') AS line,
       coalesce(m.full_name, 'N/A') AS manager_name, e.hire_date, e.is_active
FROM keyed_employees e LEFT JOIN keyed_employees m ON m.employee_id = e.manager_id
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', NULL, false
