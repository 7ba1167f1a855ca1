SELECT if(is_period_out_of_range, -1, year_num - if(month_num < 4, 1, 0)) AS fiscal_year,
       if(is_period_out_of_range, -1, (month_num + 8) % 12 // 3 + 1) AS fiscal_quarter,
       if(is_period_out_of_range, 'N/A', dayname(day)) AS weekday_name, count(*) AS line_cnt,
       count(*) - count(order_date) AS missing_date_cnt,
       count(order_date) FILTER (is_period_out_of_range) AS implausible_date_cnt,
       count(delivery_date - order_date) AS delivered_cnt,
       avg(delivery_date - order_date) FILTER (delivery_date >= order_date) AS avg_lead_days,
       count(*) FILTER (delivery_date < order_date) AS delivered_before_order_cnt,
       count(*) FILTER (created_at::DATE > order_date + INTERVAL 1 MONTH) AS entered_late_cnt
FROM checked_lines GROUP BY ALL
