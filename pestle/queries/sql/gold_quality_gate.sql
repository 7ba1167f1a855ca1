SELECT fact_name, coalesce(year_month, 'N/A') AS year_month, coalesce(k, -1) AS product_key,
       count(*) FILTER (NOT is_rejected) AS accepted_rows, count(*) FILTER (is_rejected) AS rejected_rows,
       coalesce(sum(figure) FILTER (NOT is_rejected AND day IS NOT NULL), 0)::DECIMAL(38, 4) AS published_value,
       coalesce(sum(figure) FILTER (is_rejected), 0)::DECIMAL(38, 4) AS rejected_value
FROM (
    SELECT 'fct_sales' AS fact_name, day, year_month, product_id,
           is_period_out_of_range OR NOT is_amount_consistent AS is_rejected, sold_amount::DECIMAL(38, 4) AS figure
    FROM checked_lines
    UNION ALL
    SELECT 'fct_inventory_movement', day, year_month, product_id, coalesce(abs(quantity::BIGINT) > 100000, false),
           if(flow = 'WRITEOFF', quantity, 0)
    FROM movements
    UNION ALL
    SELECT 'fct_adverse_event', day, year_month, product_id, is_logical_error, is_latest_version::INT
    FROM case_versions)
LEFT JOIN keyed_products USING (product_id)
GROUP BY 1, 2, 3
