WITH totals AS (
    SELECT date_trunc('month', day)::DATE AS month_start, product_id, rtrim(region, ' ') AS region,
           count(sold) AS order_lines, count(DISTINCT customer_id) AS customers,
           coalesce(sum(sold), 0)::BIGINT AS units_sold,
           coalesce(sum(line_amount), 0) AS revenue,
           coalesce(sum(CASE WHEN kind IN ('IN', 'Прихід') THEN moved
                             WHEN kind IN ('OUT', 'Видача', 'WRITEOFF', 'Списання') THEN -moved END), 0)::BIGINT
                                 AS net_qty_moved,
           coalesce(sum(moved) FILTER (kind IN ('WRITEOFF', 'Списання')), 0)::BIGINT AS writeoff_qty,
           count(visit_id) AS activities, count(DISTINCT doctor_id) AS doctors_covered,
           coalesce(sum(samples_qty), 0)::BIGINT AS samples_given,
           coalesce(sum(prescriptions_count), 0)::BIGINT AS rx_count,
           coalesce(sum(patients_count), 0)::BIGINT AS patients, count(ae_id) AS ae_cases,
           count(*) FILTER (rtrim(seriousness, ' ') IN ('Serious', 'Critical')) AS ae_serious
    FROM (
        SELECT day, product_id, region, customer_id, quantity AS sold, line_amount
        FROM lines LEFT JOIN last_customers USING (customer_id)
        WHERE rtrim(currency, ' ') = 'UAH' AND quantity > 0 AND rtrim(status, ' ') NOT IN ('CANCELLED', 'RETURN')
        UNION ALL BY NAME SELECT day, product_id, region, rtrim(movement_type, ' ') AS kind, quantity AS moved
        FROM movements LEFT JOIN last_warehouses USING (warehouse_id) WHERE abs(quantity::BIGINT) < 100000
        UNION ALL BY NAME SELECT day, product_id, region, visit_id, doctor_id, samples_qty
        FROM visits LEFT JOIN last_doctors USING (doctor_id)
        UNION ALL BY NAME SELECT day, product_id, region, prescriptions_count, patients_count
        FROM scripts LEFT JOIN last_doctors USING (doctor_id)
        UNION ALL BY NAME SELECT report_date AS day, product_id, region, ae_id, seriousness FROM last_reports)
    WHERE day BETWEEN DATE '2024-01-01' AND DATE '2026-08-14' GROUP BY ALL)
SELECT month_start, product_id, region, brand_name, inn, atc_code, rx_otc, manufacturer, order_lines, customers,
       units_sold,
       round(revenue, 2)::DECIMAL(18, 2) AS revenue_uah, net_qty_moved, writeoff_qty, activities, doctors_covered,
       samples_given, rx_count, patients, ae_cases, ae_serious,
       (sign(revenue) * (((abs(revenue) * 20000)::HUGEINT + 100 * activities) // nullif(200 * activities, 0)))
           ::DECIMAL(15, 0) * 0.01 AS revenue_per_activity,
       (sign(rx_count) * ((abs(rx_count) * 200 + doctors_covered) // nullif(2 * doctors_covered, 0)))
           ::DECIMAL(15, 0) * 0.01 AS rx_per_covered_doctor
FROM totals LEFT JOIN last_products USING (product_id)
