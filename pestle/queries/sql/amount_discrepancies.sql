SELECT order_line_id, line_amount,
       round(gross * (100 - coalesce(discount_pct, 0)) * 0.01, 2)::DECIMAL(38, 4) AS expected_amount,
       line_amount - expected_amount AS difference, line_amount::DOUBLE / nullif(expected_amount, 0)::DOUBLE AS factor
FROM checked_lines
WHERE NOT is_amount_consistent AND line_amount IS NOT NULL AND quantity IS NOT NULL AND unit_price IS NOT NULL
