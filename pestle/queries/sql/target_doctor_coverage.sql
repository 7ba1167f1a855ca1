SELECT coalesce(nullif(trim(region, ' '), ''), 'N/A') AS region, coalesce(segment, 'N') AS segment,
       count(*) AS target_doctors, count(n) AS doctors_visited, coalesce(sum(n), 0)::BIGINT AS visit_cnt,
       count(n) / count(*) AS coverage
FROM keyed_doctors
LEFT JOIN (SELECT doctor_key, count(*) AS n FROM visits JOIN people USING (doctor_id)
           WHERE year_num = 2026 GROUP BY ALL) USING (doctor_key)
WHERE doctor_id = golden_id AND target_flag GROUP BY ALL
