SELECT coalesce(brand_name, 'N/A') AS product_name, sum(visit_cnt)::BIGINT AS visit_cnt,
       sum(prescriptions_cnt)::BIGINT AS prescriptions_cnt, sum(net_amount) AS sales_amount,
       sum(net_amount)::DOUBLE / nullif(sum(visit_cnt), 0) AS sales_per_visit
FROM promo_effect LEFT JOIN keyed_products ON k = product_key WHERE year_num = 2026 GROUP BY ALL
