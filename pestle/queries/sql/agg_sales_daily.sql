SELECT coalesce(date_key, -1) AS date_key, coalesce(day, DATE '1900-01-01') AS calendar_date,
       coalesce(p.k, -1) AS product_key, coalesce(account_key, -1) AS account_key, coalesce(e.k, -1) AS employee_key,
       coalesce(w.k, -1) AS warehouse_key,
       CASE trim(status, ' ') WHEN 'NEW' THEN 'Нове' WHEN 'CONFIRMED' THEN 'Підтверджене'
           WHEN 'SHIPPED' THEN 'Відвантажене' WHEN 'DELIVERED' THEN 'Доставлене' WHEN 'CANCELLED' THEN 'Скасоване'
           WHEN 'RETURN' THEN 'Повернення' ELSE 'N/A' END AS order_status,
       CASE trim(currency, ' ') WHEN 'UAH' THEN 'грн' WHEN 'USD' THEN 'usd' WHEN 'EUR' THEN 'eur' ELSE 'N/A' END
           AS currency,
       count(*) AS order_line_cnt, sum(quantity)::DECIMAL(38, 3) AS total_qty, sum(gross) AS gross_amount,
       sum(discount) AS discount_amount, sum(line_amount) AS net_amount
FROM lines LEFT JOIN keyed_products p USING (product_id) LEFT JOIN accounts USING (customer_id)
LEFT JOIN keyed_employees e USING (employee_id) LEFT JOIN keyed_warehouses w USING (warehouse_id)
GROUP BY ALL
