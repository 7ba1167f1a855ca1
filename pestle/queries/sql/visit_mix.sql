SELECT CASE WHEN activity_type = 'Visit' THEN 'Visit' WHEN activity_type IN ('RoundTable', 'Symposium') THEN 'Event'
            WHEN activity_type = 'EDetailing' THEN 'Call' ELSE 'N/A' END AS category,
       CASE category WHEN 'Call' THEN 'Remote' WHEN 'N/A' THEN 'N/A' ELSE 'F2F' END AS channel, *
FROM (SELECT coalesce(nullif(trim(activity_type, ' '), ''), 'N/A') AS activity_type, count(*) AS visit_cnt,
             count(duration_min) AS completed_cnt, avg(duration_min) AS avg_duration_min
      FROM visits GROUP BY ALL)
