SELECT month_start, year_month, year_num, month_num, coalesce(k, -1) AS product_key,
       coalesce(nullif(trim(seriousness, ' '), ''), 'N/A') AS seriousness,
       coalesce(nullif(trim(region, ' '), ''), 'N/A') AS region, count(*) FILTER (is_latest_version) AS case_cnt,
       count(*) FILTER (is_latest_version AND trim(outcome, ' ') = 'Fatal') AS fatal_cnt,
       count(*) FILTER (is_logical_error) AS logical_error_cnt
FROM case_versions LEFT JOIN keyed_products USING (product_id)
WHERE day IS NOT NULL GROUP BY ALL
