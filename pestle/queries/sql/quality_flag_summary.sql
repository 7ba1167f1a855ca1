SELECT fact_name, flag_name, coalesce(year_month, 'N/A') AS year_month, count(*) AS total_rows,
       count(*) FILTER (flag) AS flagged_rows
FROM (
    SELECT 'fct_sales' AS fact_name, 'is_src_duplicate' AS flag_name, year_month, is_src_duplicate AS flag FROM lines
    UNION ALL SELECT 'fct_sales', 'is_period_out_of_range', year_month, is_period_out_of_range FROM checked_lines
    UNION ALL SELECT 'fct_sales', 'is_amount_inconsistent', year_month, NOT is_amount_consistent FROM checked_lines
    UNION ALL SELECT 'fct_inventory_movement', 'is_src_duplicate', year_month, is_src_duplicate FROM movements
    UNION ALL SELECT 'fct_inventory_movement', 'is_qty_outlier', year_month, abs(quantity::BIGINT) > 100000
    FROM movements
    UNION ALL SELECT 'fct_visit', 'is_src_duplicate', year_month, is_src_duplicate FROM visits
    UNION ALL SELECT 'fct_prescription', 'is_src_duplicate', year_month, is_src_duplicate FROM scripts
    UNION ALL SELECT 'fct_adverse_event', 'is_logical_error', year_month, is_logical_error FROM case_versions)
GROUP BY ALL
