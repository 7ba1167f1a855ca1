SELECT customer_id, count(*) AS version_cnt, count(DISTINCT golden_id) AS account_cnt,
       arg_max(golden_id, load_time) AS current_account_id, min(load_time) AS first_start, max(load_time) AS last_start
FROM (SELECT *, (coalesce(name, 'N/A'), coalesce(nullif(trim(edrpou, ' '), ''), 'N/A'), golden_id) AS state
      FROM customer_snapshots
      QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY load_time))
GROUP BY customer_id HAVING count(*) > 1
