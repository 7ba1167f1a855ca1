SELECT table_name, prefix, count(*) AS id_cnt, count(*) - count(number) AS malformed_cnt, min(number) AS min_number,
       max(number) AS max_number, max(number) - min(number) + 1 - count(DISTINCT number) AS unused_cnt,
       prefix || '-' || printf('%09d', max(number) + 1) AS next_id
FROM (
    SELECT table_name, split_part(id, '-', 1) AS prefix,
           CASE WHEN regexp_full_match(split_part(id, '-', 2), '[0-9]{1,18}') THEN split_part(id, '-', 2)::BIGINT END
               AS number
    FROM (SELECT 'sales_orders' AS table_name, order_line_id AS id FROM sales_orders
          UNION SELECT 'inventory_movements', movement_id FROM inventory_movements
          UNION SELECT 'doctor_visits', visit_id FROM doctor_visits
          UNION SELECT 'prescriptions', prescription_id FROM prescriptions
          UNION SELECT 'adverse_events', ae_id FROM adverse_events))
GROUP BY table_name, prefix
