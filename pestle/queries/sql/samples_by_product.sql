SELECT coalesce(brand_name, 'N/A') AS product_name, sum(coalesce(samples_qty, 0))::BIGINT AS samples_qty,
       count(*) AS visit_cnt
FROM visits LEFT JOIN last_products USING (product_id) WHERE day IS NOT NULL GROUP BY ALL
