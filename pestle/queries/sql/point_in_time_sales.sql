SELECT order_line_id, l.product_id, order_date, load_time AS version_start, base_price_uah,
       quantity * base_price_uah::DECIMAL(38, 4) AS list_amount
FROM lines l LEFT JOIN product_versions v
  ON v.product_id = l.product_id AND order_date >= if(load_time = first_load, TIMESTAMP '-infinity', load_time)
 AND order_date < coalesce(end_date, TIMESTAMP 'infinity')
