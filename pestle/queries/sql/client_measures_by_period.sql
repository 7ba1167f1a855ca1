SELECT period, count(DISTINCT coalesce(account_key, -1)) AS buying_clients, sum(line_amount) AS net_amount,
       sum(discount)::DOUBLE / nullif(sum(gross), 0)::DOUBLE * 100 AS average_discount_pct
FROM (SELECT *, unnest([day::VARCHAR, year_month, year_num::VARCHAR, 'ALL']) AS period FROM lines WHERE day IS NOT NULL)
LEFT JOIN accounts USING (customer_id) GROUP BY period
