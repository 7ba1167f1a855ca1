SELECT month_start, year_month, year_num, month_num, coalesce(w.k, -1) AS warehouse_key,
       coalesce(p.k, -1) AS product_key,
       count(*) AS movement_cnt, sum(if(flow = 'IN', quantity, 0))::DECIMAL(38, 3) AS qty_in,
       sum(if(flow = 'OUT', quantity, 0))::DECIMAL(38, 3) AS qty_out,
       sum(if(flow = 'WRITEOFF', quantity, 0))::DECIMAL(38, 3) AS qty_writeoff,
       sum(signed_qty)::DECIMAL(38, 3) AS qty_net
FROM movements LEFT JOIN keyed_products p USING (product_id) LEFT JOIN keyed_warehouses w USING (warehouse_id)
WHERE day IS NOT NULL GROUP BY ALL
