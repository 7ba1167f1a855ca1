SELECT coalesce(brand_name, 'N/A') AS product_name, period, count(visit_id) AS visit_cnt,
       coalesce(sum(samples_qty), 0)::BIGINT AS samples_qty,
       if(period = 'ALL', NULL,
          count(DISTINCT (p.k, e.k, coalesce(nullif(trim(activity_type, ' '), ''), 'N/A'), doctor_key))
                                FILTER (visit_id IS NOT NULL)) AS doctors_covered,
       if(period = 'ALL', NULL, count(DISTINCT (p.k, doctor_key)) FILTER (visit_id IS NULL)) AS doctors_prescribing
FROM (SELECT *, unnest([year_month, 'ALL']) AS period
      FROM (SELECT * FROM visits UNION ALL BY NAME SELECT * FROM scripts) WHERE day IS NOT NULL)
LEFT JOIN keyed_products p USING (product_id) LEFT JOIN keyed_employees e USING (employee_id)
LEFT JOIN people USING (doctor_id)
GROUP BY 1, 2
