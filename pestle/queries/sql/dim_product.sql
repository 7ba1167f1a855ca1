SELECT p.k AS product_key, product_id, coalesce(brand_name, 'N/A') AS brand_name, coalesce(sku_code, 'N/A') AS sku_code,
       coalesce(barcode, 'N/A') AS barcode, coalesce(registration_number, 'N/A') AS registration_number,
       coalesce(inn, 'N/A') AS inn, coalesce(atc_code, 'N/A') AS atc_code,
       coalesce(list_position(string_split('A B C D G H J L M N P R S V', ' '), trim(p.atc_code, ' ')[1]), -1)::BIGINT
           AS atc_class_key,
       coalesce(form, 'N/A') AS form, coalesce(dosage, 'N/A') AS dosage, coalesce(m.k, -1) AS manufacturer_key,
       coalesce(rx_otc, 'N/A') AS rx_otc, base_price_uah, is_active, atc_class_key > 0 AS is_atc_code_valid, created_at
FROM keyed_products p LEFT JOIN member_lists m ON dimension = 'dim_manufacturer' AND id = trim(manufacturer, ' ')
UNION ALL SELECT -1, 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', 'N/A', -1, 'N/A', 'N/A', -1, 'N/A', NULL, false, false,
                 NULL
