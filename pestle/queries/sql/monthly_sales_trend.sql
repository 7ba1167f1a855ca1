SELECT year_month, sum(sold_amount) AS sales_amount FROM lines WHERE year_num = 2026 GROUP BY ALL
