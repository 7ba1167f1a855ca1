SELECT specialty, coalesce(year_month, year_num::VARCHAR, 'ALL') AS period,
       count(DISTINCT doctor) FILTER (visit_id IS NOT NULL) AS doctors_visited,
       count(DISTINCT doctor) FILTER (visit_id IS NULL) AS doctors_prescribing
FROM (SELECT visit_id, coalesce(specialty, 'N/A') AS specialty, coalesce(doctor_key, -1) AS doctor,
             coalesce(year_num, -1) AS year_num, coalesce(year_month, 'N/A') AS year_month
      FROM (SELECT * FROM visits UNION ALL BY NAME SELECT * FROM scripts) LEFT JOIN people USING (doctor_id))
GROUP BY specialty, ROLLUP (year_num, year_month)
