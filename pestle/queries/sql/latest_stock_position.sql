SELECT customer_id, product_id, coalesce(c.name, 'N/A') AS account_name, coalesce(brand_name, 'N/A') AS product_name,
       last_day(max(day)) AS snapshot_date, sum(signed_qty)::BIGINT AS quantity_on_hand,
       sum(signed_qty)::BIGINT * base_price_uah::DECIMAL(38, 4) AS stock_value
FROM movements JOIN last_products USING (product_id) JOIN last_warehouses USING (warehouse_id)
JOIN last_customers c ON customer_id = owner_customer_id
WHERE day BETWEEN DATE '2020-01-01' AND DATE '2026-08-14' AND abs(quantity::BIGINT) <= 100000
GROUP BY customer_id, product_id, c.name, brand_name, base_price_uah
QUALIFY snapshot_date = max(last_day(max(day))) OVER ()
