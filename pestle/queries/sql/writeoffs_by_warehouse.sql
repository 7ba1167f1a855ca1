SELECT coalesce(name, 'N/A') AS warehouse_name, sum(if(flow = 'WRITEOFF', quantity, 0))::DECIMAL(38, 3) AS qty_writeoff
FROM movements LEFT JOIN last_warehouses USING (warehouse_id) WHERE year_num = 2026 GROUP BY ALL
