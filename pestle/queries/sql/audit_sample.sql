SELECT (row_number() OVER (ORDER BY md5('42|' || order_line_id), order_line_id))::INT AS draw_no,
       order_line_id, row_id, order_date, customer_id, product_id, line_amount
FROM lines QUALIFY draw_no <= 1000
