SELECT *, returns_amount::DOUBLE / nullif(sales_amount + returns_amount, 0)::DOUBLE AS return_share
FROM (SELECT year_num, quarter(day)::INT AS quarter_num, coalesce(rx_otc, 'N/A') AS rx_otc,
             sum(sold_amount) AS sales_amount,
             sum(sold_qty)::DECIMAL(38, 3) AS packs_sold, sum(returned_amount) AS returns_amount
      FROM lines LEFT JOIN last_products USING (product_id) WHERE day IS NOT NULL GROUP BY ALL)
