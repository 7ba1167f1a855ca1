SELECT manufacturer, region, coalesce(year_month, year_num::VARCHAR, 'ALL') AS period,
       count(DISTINCT account) AS buying_clients
FROM (SELECT coalesce(nullif(trim(manufacturer, ' '), ''), 'N/A') AS manufacturer, coalesce(region, 'N/A') AS region,
             coalesce(account_key, -1) AS account, coalesce(year_num, -1) AS year_num,
             coalesce(year_month, 'N/A') AS year_month
      FROM lines LEFT JOIN last_products USING (product_id) LEFT JOIN accounts USING (customer_id))
GROUP BY manufacturer, region, ROLLUP (year_num, year_month)
