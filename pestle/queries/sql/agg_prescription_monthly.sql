SELECT month_start, year_month, year_num, month_num, coalesce(k, -1) AS product_key,
       coalesce(specialty, 'N/A') AS specialty, coalesce(region, 'N/A') AS region,
       count(DISTINCT coalesce(doctor_key, -1)) AS doctor_cnt, sum(coalesce(patients_count, 0))::BIGINT AS patients_cnt,
       sum(coalesce(prescriptions_count, 0))::BIGINT AS prescriptions_cnt
FROM scripts LEFT JOIN keyed_products USING (product_id) LEFT JOIN people USING (doctor_id)
WHERE day IS NOT NULL GROUP BY ALL
