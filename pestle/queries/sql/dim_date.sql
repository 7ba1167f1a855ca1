WITH calendar AS (
    SELECT date_key, day AS calendar_date, dayofyear(day)::INT AS day_of_year, dayofmonth(day)::INT AS day_of_month,
           isodow(day)::INT AS day_of_week, dayname(day) AS weekday_name, upper(dayname(day)[:3]) AS weekday_name_short,
           (count_if(isodow(day) = 1 OR dayofyear(day) = 1) OVER (PARTITION BY year_num ORDER BY day))::INT
               AS week_of_year,
           (count_if(isodow(day) = 1 OR day = month_start) OVER (PARTITION BY month_start ORDER BY day))::INT
               AS week_of_month,
           month_num, monthname(day) AS month_name, upper(monthname(day)[:3]) AS month_name_short,
           quarter(day)::INT AS quarter_num, year_num, strftime(day, '%m-%Y') AS mm_yyyy,
           upper(strftime(day, '%b-%Y')) AS month_year, year_num - if(month_num < 4, 1, 0) AS fiscal_year,
           (month_num + 8) % 12 // 3 + 1 AS fiscal_quarter, (month_num + 8) % 12 + 1 AS fiscal_month
    FROM days
    UNION ALL SELECT -1, DATE '1900-01-01', -1, -1, -1, 'N/A', 'N/A', -1, -1, -1, 'N/A', 'N/A', -1, -1, 'N/A', 'N/A',
                     -1, -1, -1)
SELECT calendar.*, coalesce(ordered.n, 0) AS order_rows, coalesce(delivered.n, 0) AS delivery_rows
FROM calendar
LEFT JOIN (SELECT coalesce(date_key, -1) AS date_key, count(*) AS n
           FROM sales_orders LEFT JOIN days ON day = order_date GROUP BY ALL) ordered USING (date_key)
LEFT JOIN (SELECT coalesce(date_key, -1) AS date_key, count(*) AS n
           FROM sales_orders LEFT JOIN days ON day = delivery_date GROUP BY ALL) delivered USING (date_key)
