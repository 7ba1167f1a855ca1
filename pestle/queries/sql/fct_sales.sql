SELECT order_line_id, coalesce(order_number, 'N/A') AS order_number, order_date, coalesce(l.date_key, -1) AS date_key,
       coalesce(d.date_key, -1) AS delivery_date_key, coalesce(c.k, -1) AS customer_ref_key,
       coalesce(w.k, -1) AS warehouse_ref_key, coalesce(p.k, -1) AS product_ref_key,
       coalesce(e.k, -1) AS employee_ref_key,
       coalesce(list_position(['NEW', 'CONFIRMED', 'SHIPPED', 'DELIVERED', 'CANCELLED', 'RETURN'], trim(status, ' ')),
                -1)::BIGINT AS status_key,
       coalesce(list_position(['UAH', 'USD', 'EUR'], trim(currency, ' ')), -1)::BIGINT AS currency_key,
       quantity::DECIMAL(18, 3) AS quantity, unit_price, discount_pct, gross::DECIMAL(18, 4) AS gross_amount,
       discount::DECIMAL(18, 4) AS discount_amount, line_amount, is_return,
       coalesce(rtrim(status, ' ') = 'CANCELLED', false) AS is_cancelled,
       is_amount_consistent, is_period_out_of_range, is_src_duplicate, l.updated_at
FROM checked_lines l LEFT JOIN days d ON d.day = delivery_date
LEFT JOIN keyed_customers c USING (customer_id) LEFT JOIN keyed_warehouses w USING (warehouse_id)
LEFT JOIN keyed_products p USING (product_id) LEFT JOIN keyed_employees e USING (employee_id)
