SELECT coalesce(region, 'N/A') AS region, sum(sold_amount) AS sales_amount, sum(sold_qty)::DECIMAL(38, 3) AS packs_sold
FROM lines LEFT JOIN accounts USING (customer_id) WHERE year_month = '2026-07' GROUP BY ALL
