SELECT doctor_id, last_name || ' ' || first_name AS doctor_name, specialty, segment, region, city, v.employee_id,
       e.full_name AS rep_name, m.full_name AS manager_name, e.territory, v.visits, minutes_spent, samples, last_visit,
       coalesce(rx, 0) AS rx_total, coalesce(kinds, 0) AS products_prescribed, coalesce(reported, 0) AS ae_reported,
       coalesce(serious, 0) AS ae_serious,
       (sign(rx_total) * ((abs(rx_total) * 200 + v.visits) // (2 * v.visits)))::DECIMAL(15, 0) * 0.01 AS rx_per_visit
FROM (SELECT doctor_id, employee_id, count(*) AS visits, sum(duration_min)::BIGINT AS minutes_spent,
             sum(samples_qty)::BIGINT AS samples, max(visit_date) AS last_visit
      FROM visits WHERE duration_min BETWEEN 1 AND 600 GROUP BY ALL) v
JOIN last_doctors USING (doctor_id)
LEFT JOIN (SELECT doctor_id, sum(prescriptions_count)::BIGINT AS rx, count(DISTINCT product_id) AS kinds
           FROM scripts GROUP BY ALL) USING (doctor_id)
LEFT JOIN (SELECT reporter_doctor_id AS doctor_id, count(*) AS reported,
                  count(*) FILTER (rtrim(seriousness, ' ') IN ('Serious', 'Critical')) AS serious
           FROM last_reports GROUP BY ALL) USING (doctor_id)
LEFT JOIN last_employees e ON e.employee_id = v.employee_id LEFT JOIN last_employees m ON m.employee_id = e.manager_id
WHERE target_flag
ORDER BY rx_per_visit DESC, v.visits DESC, doctor_id, v.employee_id NULLS FIRST LIMIT 50
