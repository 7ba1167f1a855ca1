SELECT year_month, source_rows, coalesce(n, 0) AS fact_rows, fact_rows AS daily_rows,
       if(year_month = 'N/A', 0, fact_rows) AS monthly_rows, source_amount, coalesce(amount, 0) AS fact_amount,
       fact_amount AS daily_amount, if(year_month = 'N/A', 0, fact_amount) AS monthly_amount
FROM (SELECT coalesce(year_month, 'N/A') AS year_month, count(*) AS source_rows,
             coalesce(sum(line_amount), 0) AS source_amount
      FROM sales_orders LEFT JOIN days ON day = order_date GROUP BY ALL)
LEFT JOIN (SELECT coalesce(year_month, 'N/A') AS year_month, count(*) AS n, sum(line_amount) AS amount
           FROM lines GROUP BY ALL) USING (year_month)
