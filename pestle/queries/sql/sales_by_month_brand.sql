SELECT year_month, coalesce(brand_name, 'N/A') AS brand_name, sum(quantity)::BIGINT AS total_units,
       sum(line_amount) AS net_amount
FROM lines JOIN last_products USING (product_id) WHERE day IS NOT NULL GROUP BY ALL
