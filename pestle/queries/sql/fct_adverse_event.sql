SELECT ae_id, case_version, ae_id || '-' || coalesce(case_version, 0) AS item_id, report_date,
       coalesce(date_key, -1) AS date_key, coalesce(p.k, -1) AS product_ref_key, coalesce(d.k, -1) AS doctor_ref_key,
       coalesce(s.k, -1) AS seriousness_key, coalesce(o.k, -1) AS outcome_key, coalesce(n.k, -1) AS report_source_key,
       coalesce(r.k, -1) AS region_key, is_latest_version, is_logical_error, 1 AS case_cnt, c.updated_at
FROM case_versions c LEFT JOIN keyed_products p USING (product_id)
LEFT JOIN keyed_doctors d ON d.doctor_id = reporter_doctor_id
LEFT JOIN member_lists s ON s.dimension = 'dim_ae_seriousness' AND s.id = trim(seriousness, ' ')
LEFT JOIN member_lists o ON o.dimension = 'dim_ae_outcome' AND o.id = trim(outcome, ' ')
LEFT JOIN member_lists n ON n.dimension = 'dim_report_source' AND n.id = trim(report_source, ' ')
LEFT JOIN regions r ON r.id = trim(c.region, ' ')
