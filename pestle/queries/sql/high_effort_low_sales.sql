SELECT (row_number() OVER (ORDER BY sales_per_visit, product_name))::INT AS position, *
FROM (
    SELECT *, sales_amount::DOUBLE / visit_cnt AS sales_per_visit
    FROM (SELECT coalesce(brand_name, 'N/A') AS product_name, sum(visit_cnt)::BIGINT AS visit_cnt,
                 sum(net_amount) AS sales_amount
          FROM promo_effect LEFT JOIN keyed_products ON k = product_key WHERE year_num = 2026 GROUP BY ALL)
    WHERE visit_cnt > 0 QUALIFY visit_cnt * count(*) OVER () >= sum(visit_cnt) OVER ())
QUALIFY position <= 10
