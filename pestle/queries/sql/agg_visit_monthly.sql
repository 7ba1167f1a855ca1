SELECT month_start, year_month, year_num, month_num, coalesce(e.k, -1) AS employee_key,
       coalesce(p.k, -1) AS product_key,
       coalesce(specialty, 'N/A') AS specialty, coalesce(nullif(trim(activity_type, ' '), ''), 'N/A') AS activity_type,
       coalesce(region, 'N/A') AS region, count(*) AS visit_cnt, count(DISTINCT coalesce(doctor_key, -1)) AS doctor_cnt,
       sum(coalesce(duration_min, 0))::BIGINT AS duration_min, sum(coalesce(samples_qty, 0))::BIGINT AS samples_qty
FROM visits LEFT JOIN keyed_products p USING (product_id) LEFT JOIN people USING (doctor_id)
LEFT JOIN keyed_employees e USING (employee_id)
WHERE day IS NOT NULL GROUP BY ALL
