SELECT doctor_id, product_id, if(promoted IS NULL, 'prescribed_only', 'promoted_only') AS side,
       coalesce(promoted, prescribed) AS row_cnt
FROM (SELECT doctor_id, product_id, count(*) AS promoted FROM visits GROUP BY ALL)
FULL JOIN (SELECT doctor_id, product_id, count(*) AS prescribed FROM scripts GROUP BY ALL) USING (doctor_id, product_id)
WHERE (promoted IS NULL OR prescribed IS NULL)
  AND doctor_id IN (SELECT doctor_id FROM doctors) AND product_id IN (SELECT product_id FROM products)
