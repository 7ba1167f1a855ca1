SELECT coalesce(full_name, 'N/A') AS employee_name, count(*) AS visit_cnt,
       sum(coalesce(samples_qty, 0))::BIGINT AS samples_qty
FROM visits LEFT JOIN last_employees USING (employee_id) WHERE year_month = '2026-07' GROUP BY ALL
