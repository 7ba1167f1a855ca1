SELECT *, sales_amount::DOUBLE / nullif(visit_cnt, 0) AS sales_per_visit
FROM (
    SELECT year_num - if(month_num < 4, 1, 0) AS fiscal_year,
           coalesce(nullif(trim(manufacturer, ' '), ''), 'N/A') AS manufacturer,
           coalesce(sum(sold_amount), 0) AS sales_amount, coalesce(sum(sold_qty), 0)::DECIMAL(38, 3) AS packs_sold,
           coalesce(sum(returned_amount), 0) AS returns_amount, count(visit_id) AS visit_cnt,
           coalesce(sum(prescriptions_count), 0)::BIGINT AS prescriptions_cnt,
           coalesce(sum(quantity) FILTER (flow = 'WRITEOFF'), 0)::DECIMAL(38, 3) AS qty_writeoff,
           count(ae_id) AS case_cnt
    FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM movements UNION ALL BY NAME SELECT * FROM visits
          UNION ALL BY NAME SELECT * FROM scripts UNION ALL BY NAME SELECT * FROM case_versions WHERE is_latest_version)
    LEFT JOIN last_products USING (product_id) WHERE day IS NOT NULL GROUP BY ALL)
