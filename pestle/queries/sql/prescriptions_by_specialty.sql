SELECT (row_number() OVER (ORDER BY prescriptions_cnt DESC, specialty))::INT AS position, *,
       prescriptions_cnt / nullif(patients_cnt, 0) AS prescriptions_per_patient
FROM (SELECT coalesce(specialty, 'N/A') AS specialty,
             sum(coalesce(prescriptions_count, 0))::BIGINT AS prescriptions_cnt,
             sum(coalesce(patients_count, 0))::BIGINT AS patients_cnt
      FROM scripts LEFT JOIN people USING (doctor_id) WHERE day IS NOT NULL GROUP BY ALL)
