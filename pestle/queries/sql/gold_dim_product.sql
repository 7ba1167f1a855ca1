SELECT k AS product_key, product_id, coalesce(brand_name, 'N/A') AS brand_name, coalesce(sku_code, 'N/A') AS sku_code,
       coalesce(inn, 'N/A') AS inn, coalesce(atc_code, 'N/A') AS atc_code,
       CASE trim(p.atc_code, ' ')[1]
           WHEN 'A' THEN 'Alimentary tract and metabolism' WHEN 'B' THEN 'Blood and blood forming organs'
           WHEN 'C' THEN 'Cardiovascular system' WHEN 'D' THEN 'Dermatologicals'
           WHEN 'G' THEN 'Genito-urinary system and sex hormones' WHEN 'H' THEN 'Systemic hormonal preparations'
           WHEN 'J' THEN 'Antiinfectives for systemic use' WHEN 'L' THEN 'Antineoplastic and immunomodulating agents'
           WHEN 'M' THEN 'Musculo-skeletal system' WHEN 'N' THEN 'Nervous system' WHEN 'P' THEN 'Antiparasitic products'
           WHEN 'R' THEN 'Respiratory system' WHEN 'S' THEN 'Sensory organs' WHEN 'V' THEN 'Various' ELSE 'N/A'
       END AS atc_class,
       coalesce(form, 'N/A') AS form, coalesce(dosage, 'N/A') AS dosage,
       coalesce(nullif(trim(manufacturer, ' '), ''), 'N/A') AS manufacturer, coalesce(rx_otc, 'N/A') AS rx_otc,
       base_price_uah, is_active
FROM keyed_products p
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', NULL, false
