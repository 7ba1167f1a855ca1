WITH names AS (
    SELECT unnest(['dim_activity_type', 'dim_ae_seriousness', 'dim_ae_outcome', 'dim_report_source']) AS dimension)
SELECT dimension, k AS member_key, name,
       if(dimension = 'dim_activity_type', name = 'EDetailing', NULL) AS is_remote,
       if(dimension = 'dim_activity_type', name IN ('RoundTable', 'Symposium'), NULL) AS is_group_event,
       if(dimension = 'dim_ae_seriousness', coalesce(list_position(['Non-serious', 'Serious', 'Critical'], name), 0),
          NULL)::SMALLINT AS severity_rank,
       if(dimension = 'dim_ae_outcome', name = 'Fatal', NULL) AS is_fatal,
       if(dimension = 'dim_ae_outcome', name IN ('Recovered', 'Recovered with sequelae'), NULL) AS is_recovered,
       if(dimension = 'dim_report_source', name = 'HCP', NULL) AS is_hcp_reported
FROM (SELECT dimension, k, name FROM member_lists JOIN names USING (dimension)
      UNION ALL SELECT dimension, -1, 'N/A' FROM names)
