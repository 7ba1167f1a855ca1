SELECT table_name, ((epoch_us(newest) - epoch_us(updated_at)) // 86400000000)::INT AS lag_days, count(*) AS late_rows,
       min(row_id) AS first_row_id
FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY table_name ORDER BY row_id
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM (SELECT 'sales_orders' AS table_name, row_id, updated_at FROM sales_orders
          UNION ALL SELECT 'inventory_movements', row_id, updated_at FROM inventory_movements
          UNION ALL SELECT 'doctor_visits', row_id, updated_at FROM doctor_visits
          UNION ALL SELECT 'prescriptions', row_id, updated_at FROM prescriptions
          UNION ALL SELECT 'adverse_events', row_id, updated_at FROM adverse_events))
WHERE updated_at <= newest GROUP BY ALL
