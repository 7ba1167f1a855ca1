WITH totals AS (
    SELECT year_month, coalesce(rx_otc, 'N/A') AS rx_otc, coalesce(sum(sold_amount), 0) AS sales_amount,
           coalesce(sum(sold_qty), 0)::DECIMAL(38, 3) AS packs_sold,
           coalesce(sum(returned_amount), 0) AS returns_amount,
           coalesce(sum(returned_qty), 0)::DECIMAL(38, 3) AS packs_returned, count(order_line_id) AS order_line_cnt,
           coalesce(sum(gross), 0) AS gross_amount, coalesce(sum(discount), 0) AS discount_amount,
           count(DISTINCT coalesce(account_key, -1)) FILTER (order_line_id IS NOT NULL) AS buying_clients,
           count(visit_id) AS visit_cnt, coalesce(sum(samples_qty), 0)::BIGINT AS samples_qty,
           coalesce(sum(duration_min), 0)::BIGINT AS visit_minutes,
           count(DISTINCT (p.k, e.k, coalesce(nullif(trim(activity_type, ' '), ''), 'N/A'), doctor_key))
               FILTER (visit_id IS NOT NULL) AS doctors_covered,
           coalesce(sum(prescriptions_count), 0)::BIGINT AS prescriptions_cnt,
           coalesce(sum(patients_count), 0)::BIGINT AS patients_cnt,
           count(DISTINCT (p.k, doctor_key)) FILTER (prescription_id IS NOT NULL) AS doctors_prescribing,
           count(movement_id) AS movement_cnt,
           coalesce(sum(quantity) FILTER (flow = 'IN'), 0)::DECIMAL(38, 3) AS qty_in,
           coalesce(sum(quantity) FILTER (flow = 'OUT'), 0)::DECIMAL(38, 3) AS qty_out,
           coalesce(sum(quantity) FILTER (flow = 'WRITEOFF'), 0)::DECIMAL(38, 3) AS qty_writeoff,
           count(*) FILTER (is_latest_version) AS case_cnt,
           count(*) FILTER (is_latest_version AND trim(seriousness, ' ') IN ('Serious', 'Critical')) AS serious_cnt,
           count(*) FILTER (is_latest_version AND trim(outcome, ' ') = 'Fatal') AS fatal_cnt,
           count(*) FILTER (is_logical_error) AS logical_error_cnt
    FROM (SELECT * FROM lines UNION ALL BY NAME SELECT * FROM movements UNION ALL BY NAME SELECT * FROM visits
          UNION ALL BY NAME SELECT * FROM scripts UNION ALL BY NAME SELECT * FROM case_versions)
    LEFT JOIN keyed_products p USING (product_id) LEFT JOIN keyed_employees e USING (employee_id)
    LEFT JOIN accounts USING (customer_id) LEFT JOIN people USING (doctor_id)
    WHERE day IS NOT NULL GROUP BY 1, 2)
SELECT year_month, rx_otc, sales_amount, packs_sold, returns_amount, packs_returned, order_line_cnt,
       returns_amount::DOUBLE / nullif(sales_amount + returns_amount, 0)::DOUBLE AS return_share,
       sales_amount + returns_amount AS daily_sales_amount, packs_sold + packs_returned AS daily_packs,
       gross_amount, discount_amount, buying_clients,
       discount_amount::DOUBLE / nullif(gross_amount, 0)::DOUBLE * 100 AS average_discount_pct,
       visit_cnt, samples_qty, visit_minutes, doctors_covered,
       visit_minutes / nullif(visit_cnt, 0) AS minutes_per_visit,
       sales_amount::DOUBLE / nullif(visit_cnt, 0) AS sales_per_visit, prescriptions_cnt, patients_cnt,
       doctors_prescribing,
       prescriptions_cnt / nullif(patients_cnt, 0) AS prescriptions_per_patient,
       movement_cnt, qty_in, qty_out, qty_writeoff, qty_in - qty_out - qty_writeoff AS qty_net,
       case_cnt, serious_cnt, fatal_cnt, logical_error_cnt, visit_cnt AS promo_visit_cnt,
       prescriptions_cnt AS promo_prescriptions_cnt, sales_amount AS promo_sales_amount,
       sales_per_visit AS promo_sales_per_visit
FROM totals
UNION ALL
-- Order lines without a usable date are only in the daily mart.
SELECT 'N/A', coalesce(rx_otc, 'N/A'), 0, 0, 0, 0, 0, NULL, coalesce(sum(line_amount), 0),
       coalesce(sum(quantity), 0)::DECIMAL(38, 3), coalesce(sum(gross), 0), coalesce(sum(discount), 0),
       count(DISTINCT coalesce(account_key, -1)), sum(discount)::DOUBLE / nullif(sum(gross), 0)::DOUBLE * 100,
       0, 0, 0, 0, NULL, NULL, 0, 0, 0, NULL, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0, NULL
FROM lines LEFT JOIN last_products USING (product_id) LEFT JOIN accounts USING (customer_id)
WHERE day IS NULL GROUP BY 2
