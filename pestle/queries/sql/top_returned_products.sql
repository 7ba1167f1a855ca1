SELECT (row_number() OVER (ORDER BY return_amount DESC NULLS LAST, product_name))::INT AS position, *
FROM (SELECT coalesce(brand_name, 'N/A') AS product_name, sum(returned_amount) AS return_amount,
             sum(returned_qty)::DECIMAL(38, 3) AS return_qty
      FROM lines LEFT JOIN last_products USING (product_id) WHERE year_num = 2026 GROUP BY ALL)
QUALIFY position <= 10
