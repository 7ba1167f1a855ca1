WITH monthly AS (
    SELECT month_start, coalesce(brand_name, 'N/A') AS product_name, sum(sold_amount) AS sales_amount
    FROM lines LEFT JOIN last_products USING (product_id) WHERE day IS NOT NULL GROUP BY ALL)
SELECT m.*, p.sales_amount AS prior_amount,
       (m.sales_amount - p.sales_amount)::DOUBLE / nullif(p.sales_amount, 0)::DOUBLE AS growth
FROM monthly m LEFT JOIN monthly p ON p.product_name = m.product_name AND p.month_start = m.month_start - INTERVAL 1
    YEAR
