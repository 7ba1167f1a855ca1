SELECT product_key, count(*) AS observation_cnt,
       regr_slope(prescriptions_cnt, visit_cnt) AS rx_slope,
       regr_intercept(prescriptions_cnt, visit_cnt) AS rx_intercept,
       regr_slope(net_amount, visit_cnt) AS sales_slope, regr_intercept(net_amount, visit_cnt) AS sales_intercept
FROM promo_effect
WHERE month_start BETWEEN DATE '2024-01-01' AND DATE '2026-07-01' AND product_key <> -1 AND region <> 'N/A'
GROUP BY product_key HAVING count(*) >= 3 AND count(DISTINCT visit_cnt) >= 2
