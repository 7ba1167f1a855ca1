SELECT order_line_id, count(*) AS row_cnt, min(row_id) AS kept_row_id,
       concat_ws(',',
           if(count(DISTINCT [currency]) > 1, 'currency', NULL),
           if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
           if(count(DISTINCT [delivery_date]) > 1, 'delivery_date', NULL),
           if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
           if(count(DISTINCT [employee_id]) > 1, 'employee_id', NULL),
           if(count(DISTINCT [line_amount]) > 1, 'line_amount', NULL),
           if(count(DISTINCT [order_date]) > 1, 'order_date', NULL),
           if(count(DISTINCT [order_number]) > 1, 'order_number', NULL),
           if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
           if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
           if(count(DISTINCT [status]) > 1, 'status', NULL), if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
           if(count(DISTINCT [warehouse_id]) > 1, 'warehouse_id', NULL)) AS differing_columns,
       coalesce(string_agg(DISTINCT status, ',' ORDER BY status), '') AS statuses,
       min(line_amount) AS min_amount, max(line_amount) AS max_amount
FROM sales_orders GROUP BY order_line_id HAVING count(*) > 1
