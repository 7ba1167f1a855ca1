SELECT month_start, year_month, year_num, month_num, coalesce(p.k, -1) AS product_key,
       coalesce(e.k, -1) AS employee_key,
       coalesce(region, 'N/A') AS region, coalesce(account_type, 'N/A') AS account_type, count(*) AS order_line_cnt,
       count(DISTINCT coalesce(account_key, -1)) AS account_cnt, sum(sold_qty)::DECIMAL(38, 3) AS total_qty,
       sum(sold_amount) AS net_amount, sum(returned_qty)::DECIMAL(38, 3) AS return_qty,
       sum(returned_amount) AS return_amount
FROM lines LEFT JOIN keyed_products p USING (product_id) LEFT JOIN accounts USING (customer_id)
LEFT JOIN keyed_employees e USING (employee_id)
WHERE day IS NOT NULL GROUP BY ALL
