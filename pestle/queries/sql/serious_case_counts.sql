SELECT coalesce(year_num::VARCHAR, 'ALL') AS period, count(*) AS case_cnt,
       count(*) FILTER (trim(seriousness, ' ') IN ('Serious', 'Critical')) AS serious_cnt,
       count(*) FILTER (trim(outcome, ' ') = 'Fatal') AS fatal_cnt
FROM case_versions WHERE is_latest_version AND day IS NOT NULL GROUP BY ROLLUP (year_num)
