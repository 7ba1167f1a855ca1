-- Building blocks that every statement in this folder may use.
WITH RECURSIVE
last_products AS (
    SELECT * FROM products
    QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY updated_at DESC, row_id DESC) = 1),
last_customers AS (
    SELECT * FROM customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC, row_id DESC) = 1),
last_doctors AS (
    SELECT * FROM doctors QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY updated_at DESC, row_id DESC) = 1),
last_employees AS (
    SELECT * FROM employees
    QUALIFY row_number() OVER (PARTITION BY employee_id ORDER BY updated_at DESC, row_id DESC) = 1),
last_warehouses AS (
    SELECT * FROM warehouses
    QUALIFY row_number() OVER (PARTITION BY warehouse_id ORDER BY updated_at DESC, row_id DESC) = 1),

-- Master records with their keys. `k` is the rank of the record's own id.
keyed_products AS (SELECT *, row_number() OVER (ORDER BY product_id) AS k FROM last_products),
keyed_employees AS (SELECT *, row_number() OVER (ORDER BY employee_id) AS k FROM last_employees),
keyed_warehouses AS (SELECT *, row_number() OVER (ORDER BY warehouse_id) AS k FROM last_warehouses),
keyed_customers AS (
    SELECT *, row_number() OVER (ORDER BY customer_id) AS k, dense_rank() OVER (ORDER BY golden_id) AS account_key
    FROM (
        SELECT *, nullif(trim(edrpou, ' '), '') AS firm, min(customer_id) OVER same AS golden_id,
               (count(*) OVER same)::INT AS duplicate_cnt
        FROM last_customers
        WINDOW same AS (PARTITION BY nullif(trim(edrpou, ' '), ''), if(trim(edrpou, ' ') <> '', NULL, customer_id)))),
keyed_doctors AS (
    SELECT *, row_number() OVER (ORDER BY doctor_id) AS k, dense_rank() OVER (ORDER BY golden_id) AS doctor_key
    FROM (
        SELECT *, trim(concat(last_name, ' ', first_name, ' ', middle_name), ' ') AS full_name,
               min(doctor_id) OVER same AS golden_id, (count(*) OVER same)::INT AS duplicate_cnt
        FROM last_doctors
        WINDOW same AS (PARTITION BY upper(concat(
            trim(last_name, ' '), '|', trim(first_name, ' '), '|', trim(middle_name, ' '), '|',
            trim(lpu_name, ' ')))))),

-- Lists of the values in use.
places AS (
    SELECT region, city FROM customers UNION ALL SELECT region, city FROM doctors
    UNION ALL SELECT region, city FROM warehouses),
member_lists AS (
    SELECT dimension, id, min(name) AS name, row_number() OVER (PARTITION BY dimension ORDER BY id) AS k
    FROM (
        SELECT dimension, trim(text, ' ') AS name,
               if(dimension IN ('dim_specialty', 'dim_facility'), upper(name), name) AS id
        FROM (
            SELECT 'dim_region' AS dimension, region AS text FROM places
            UNION ALL SELECT 'dim_region', region FROM adverse_events
            UNION ALL SELECT 'dim_territory', territory FROM employees
            UNION ALL SELECT 'dim_chain', chain_name FROM customers
            UNION ALL SELECT 'dim_manufacturer', manufacturer FROM products
            UNION ALL SELECT 'dim_specialty', specialty FROM doctors
            UNION ALL SELECT 'dim_facility', lpu_name FROM doctors
            UNION ALL SELECT 'dim_activity_type', activity_type FROM doctor_visits
            UNION ALL SELECT 'dim_ae_seriousness', seriousness FROM adverse_events
            UNION ALL SELECT 'dim_ae_outcome', outcome FROM adverse_events
            UNION ALL SELECT 'dim_report_source', report_source FROM adverse_events
            UNION ALL SELECT 'ref_movement_type', movement_type FROM inventory_movements))
    WHERE id NOT IN ('', 'N/A')
    GROUP BY dimension, id),
regions AS (SELECT * FROM member_lists WHERE dimension = 'dim_region'),
cities AS (
    SELECT *, row_number() OVER (ORDER BY city_id, city) AS k
    FROM (
        SELECT DISTINCT coalesce(nullif(trim(p.region, ' '), ''), 'N/A') AS region, trim(p.city, ' ') AS city,
               coalesce(nullif(trim(p.region, ' '), ''), 'N/A') || '|' || trim(p.city, ' ') AS city_id
        FROM places p WHERE trim(p.city, ' ') <> '')),

-- Every source id with the attributes of its golden record.
accounts AS (
    SELECT c.customer_id, c.account_key, coalesce(nullif(trim(g.region, ' '), ''), 'N/A') AS region,
           coalesce(g.customer_type, 'N/A') AS account_type, g.name AS account_name
    FROM keyed_customers c JOIN keyed_customers g ON g.customer_id = c.golden_id),
people AS (
    SELECT d.doctor_id, d.doctor_key, coalesce(nullif(trim(g.region, ' '), ''), 'N/A') AS region,
           coalesce(s.name, 'N/A') AS specialty
    FROM keyed_doctors d JOIN keyed_doctors g ON g.doctor_id = d.golden_id
    LEFT JOIN member_lists s ON s.dimension = 'dim_specialty' AND s.id = upper(trim(g.specialty, ' '))),

-- Surviving transactions with their place in the calendar, which is null outside it.
days AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d')::INT AS date_key, date_trunc('month', d)::DATE AS month_start,
           strftime(d, '%Y-%m') AS year_month, year(d)::INT AS year_num, month(d)::INT AS month_num
    FROM generate_series(DATE '2015-01-01', DATE '2036-08-14', INTERVAL 1 DAY) AS series(d)),
lines AS (
    SELECT *, coalesce(rtrim(status, ' ') = 'RETURN', false) AS is_return,
           (quantity * coalesce(unit_price, 0)::DECIMAL(28, 4)) AS gross,
           round(gross * coalesce(discount_pct, 0) * 0.01, 4) AS discount,
           if(is_return, 0, line_amount) AS sold_amount, if(is_return, 0, quantity) AS sold_qty,
           if(is_return, line_amount, 0) AS returned_amount, if(is_return, quantity, 0) AS returned_qty
    FROM (SELECT *, count(*) OVER id > 1 AS is_src_duplicate FROM sales_orders
          WINDOW id AS (PARTITION BY order_line_id) QUALIFY row_id = min(row_id) OVER id)
    LEFT JOIN days ON day = order_date),
movements AS (
    SELECT *, CASE WHEN trim(movement_type, ' ') IN ('IN', 'Прихід') THEN 'IN'
                   WHEN trim(movement_type, ' ') IN ('OUT', 'Видача') THEN 'OUT'
                   WHEN trim(movement_type, ' ') IN ('WRITEOFF', 'Списання') THEN 'WRITEOFF' ELSE '' END AS flow,
           quantity::BIGINT * CASE flow WHEN 'IN' THEN 1 WHEN '' THEN 0 ELSE -1 END AS signed_qty
    FROM (SELECT *, count(*) OVER id > 1 AS is_src_duplicate FROM inventory_movements
          WINDOW id AS (PARTITION BY movement_id) QUALIFY row_id = min(row_id) OVER id)
    LEFT JOIN days ON day = movement_date::DATE),
visits AS (
    SELECT * FROM (SELECT *, count(*) OVER id > 1 AS is_src_duplicate FROM doctor_visits
                   WINDOW id AS (PARTITION BY visit_id) QUALIFY row_id = min(row_id) OVER id)
    LEFT JOIN days ON day = visit_date::DATE),
scripts AS (
    SELECT * FROM (SELECT *, count(*) OVER id > 1 AS is_src_duplicate FROM prescriptions
                   WINDOW id AS (PARTITION BY prescription_id) QUALIFY row_id = min(row_id) OVER id)
    LEFT JOIN days ON day = prescription_date),
case_versions AS (
    SELECT *, coalesce(case_version = max(case_version) OVER (PARTITION BY ae_id), false) AS is_latest_version,
           coalesce(trim(seriousness, ' ') = 'Critical' AND trim(outcome, ' ') IN ('Recovered', 'Recovering'), false)
               AS is_logical_error
    FROM (SELECT * FROM adverse_events QUALIFY row_id = max(row_id) OVER (PARTITION BY ae_id, case_version))
    LEFT JOIN days ON day = report_date),
last_reports AS (
    SELECT * FROM adverse_events
    QUALIFY row_number() OVER (PARTITION BY ae_id ORDER BY case_version DESC NULLS LAST, row_id DESC) = 1),
checked_lines AS (
    SELECT *, coalesce(order_date NOT BETWEEN DATE '2020-01-01' AND DATE '2026-08-14', true) AS is_period_out_of_range,
           coalesce(unit_price IS NOT NULL
                    AND abs(line_amount - round(gross * (100 - coalesce(discount_pct, 0)) * 0.01, 2)) <= 0.01, false)
               AS is_amount_consistent
    FROM lines),
promo_effect AS (
    SELECT month_start, year_month, year_num, month_num, coalesce(k, -1) AS product_key,
           coalesce(region, 'N/A') AS region,
           count(visit_id) AS visit_cnt, coalesce(sum(samples_qty), 0)::BIGINT AS samples_qty,
           coalesce(sum(prescriptions_count), 0)::BIGINT AS prescriptions_cnt,
           coalesce(sum(sold_qty), 0)::DECIMAL(38, 3) AS total_qty, coalesce(sum(sold_amount), 0) AS net_amount
    FROM (SELECT * FROM lines LEFT JOIN accounts USING (customer_id)
          UNION ALL BY NAME SELECT * FROM visits LEFT JOIN people USING (doctor_id)
          UNION ALL BY NAME SELECT * FROM scripts LEFT JOIN people USING (doctor_id))
    LEFT JOIN keyed_products USING (product_id)
    WHERE day IS NOT NULL GROUP BY ALL),

-- The three backfill loads, and what each saw.
loads(load_time, horizon) AS (
    VALUES (TIMESTAMP '2025-01-01', TIMESTAMP '2025-01-01'), (TIMESTAMP '2026-01-01', TIMESTAMP '2026-01-01'),
           (TIMESTAMP '2026-08-15', TIMESTAMP 'infinity')),
product_versions AS (
    SELECT *, lead(load_time) OVER (PARTITION BY product_id ORDER BY load_time) AS end_date,
           dense_rank() OVER (ORDER BY first_load, product_id) AS product_key
    FROM (
        SELECT *, min(load_time) OVER (PARTITION BY product_id) AS first_load,
               (list_transform([sku_code, barcode, registration_number, inn, brand_name, atc_code, form, dosage,
                   rx_otc],
                               lambda text: coalesce(text, 'N/A')),
                coalesce(nullif(trim(manufacturer, ' '), ''), 'N/A'), coalesce(base_price_uah, -1),
                coalesce(is_active, true), created_at) AS state
        FROM (SELECT * FROM products JOIN loads ON updated_at < horizon
              QUALIFY row_number() OVER (PARTITION BY load_time, product_id ORDER BY updated_at DESC, row_id DESC) = 1)
        QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY product_id ORDER BY load_time))),
customer_snapshots AS (
    SELECT *, min(customer_id) OVER same AS golden_id, (count(*) OVER same)::INT AS duplicate_cnt
    FROM (SELECT * FROM customers JOIN loads ON updated_at < horizon
          QUALIFY row_number() OVER (PARTITION BY load_time, customer_id ORDER BY updated_at DESC, row_id DESC) = 1)
    WINDOW same AS (PARTITION BY load_time, nullif(trim(edrpou, ' '), ''),
                    if(trim(edrpou, ' ') <> '', NULL, customer_id))),

-- Four loads of the facilities. A purged source has only each doctor's latest row.
facility_loads(load_time, horizon, is_purged) AS (
    SELECT *, year(horizon) IS NOT DISTINCT FROM 2026 FROM loads
    UNION ALL SELECT TIMESTAMP '2026-08-16', TIMESTAMP 'infinity', true),
facility_snapshots AS (
    SELECT load_time, upper(trim(lpu_name, ' ')) AS facility_id,
           {'name': min(trim(lpu_name, ' ')), 'region': coalesce(nullif(min(trim(region, ' ')), ''), 'N/A'),
            'city': coalesce(nullif(min(trim(city, ' ')), ''), 'N/A')} AS state
    FROM (SELECT * FROM doctors JOIN facility_loads ON updated_at < horizon
          QUALIFY row_number() OVER (PARTITION BY load_time, doctor_id ORDER BY updated_at DESC, row_id DESC) = 1
                  OR NOT is_purged)
    WHERE upper(trim(lpu_name, ' ')) NOT IN ('', 'N/A') GROUP BY ALL),
facility_events AS (
    SELECT * FROM (SELECT facility_id, min(load_time) AS first_load,
                          row_number() OVER (ORDER BY min(load_time), facility_id) AS facility_key
                   FROM facility_snapshots GROUP BY facility_id)
    JOIN facility_loads ON load_time >= first_load LEFT JOIN facility_snapshots USING (facility_id, load_time)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY facility_id ORDER BY load_time)),

lineage_pairs(src, dst) AS (
    SELECT depends_on_object, object_name FROM object_dependencies
    UNION SELECT src, object_name FROM lineage_pairs JOIN object_dependencies ON depends_on_object = dst)
