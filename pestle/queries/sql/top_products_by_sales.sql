SELECT (row_number() OVER (ORDER BY sales_amount DESC NULLS LAST, product_name))::INT AS position, *
FROM (SELECT coalesce(brand_name, 'N/A') AS product_name, sum(sold_amount) AS sales_amount
      FROM lines LEFT JOIN last_products USING (product_id) WHERE year_num = 2026 GROUP BY ALL)
QUALIFY position <= 10
