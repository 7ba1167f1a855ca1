WITH RECURSIVE chains(member, boss, path) AS (
    SELECT employee_id, employee_id, [employee_id] FROM last_employees
    UNION ALL
    SELECT member, m.employee_id, list_append(path, m.employee_id)
    FROM chains JOIN last_employees e ON e.employee_id = boss JOIN last_employees m ON m.employee_id = e.manager_id
    WHERE NOT list_contains(path, m.employee_id))
SELECT boss AS employee_id, count(*) AS team_size, (max(len(path)) - 1)::INT AS team_depth,
       coalesce(sum(amount) FILTER (member = boss), 0) AS own_amount, coalesce(sum(amount), 0) AS team_amount
FROM chains LEFT JOIN (SELECT employee_id, sum(sold_amount) AS amount FROM lines GROUP BY ALL) ON employee_id = member
GROUP BY boss
