WITH segments AS (
    SELECT doctor_id, load_time, first_value(coalesce(segment, 'N')) OVER (PARTITION BY load_time, upper(concat(
               trim(last_name, ' '), '|', trim(first_name, ' '), '|', trim(middle_name, ' '), '|',
               trim(lpu_name, ' '))) ORDER BY doctor_id) AS segment
    FROM (SELECT * FROM doctors JOIN loads ON updated_at < horizon
          QUALIFY row_number() OVER (PARTITION BY load_time, doctor_id ORDER BY updated_at DESC, row_id DESC) = 1)),
judged AS (
    SELECT visit_id, prescription_id, year_month, samples_qty, prescriptions_count,
           coalesce(arg_max(segment, load_time) FILTER (load_time <= day), arg_min(segment, load_time), 'N/A')
               AS segment_then,
           coalesce(arg_max(segment, load_time), 'N/A') AS segment_now
    FROM (SELECT * FROM visits UNION ALL BY NAME SELECT * FROM scripts) LEFT JOIN segments USING (doctor_id)
    WHERE day IS NOT NULL GROUP BY 1, 2, 3, 4, 5)
SELECT year_month, segment_then, segment_now, count(visit_id) AS visit_cnt,
       coalesce(sum(samples_qty), 0)::BIGINT AS samples_qty,
       coalesce(sum(prescriptions_count), 0)::BIGINT AS prescriptions_cnt
FROM judged GROUP BY ALL
