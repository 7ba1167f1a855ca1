-- DuckDB divides decimals as doubles, so the ratio is worked out in whole ten-thousandths.
SELECT *, (sign(net_amount) * (((abs(net_amount) * 20000)::HUGEINT + visit_cnt) // nullif(2 * visit_cnt, 0)))
              ::DECIMAL(30, 0) * 0.0001 AS net_amount_per_visit
FROM promo_effect
