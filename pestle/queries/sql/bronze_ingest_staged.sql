SELECT 'exec-7' AS executor_run_id, 'run-3' AS processor_run_id, TIMESTAMP '2026-01-15 00:10:05' AS processing_time,
       TIMESTAMP '2026-01-14' AS business_time, *
FROM inventory_movements
