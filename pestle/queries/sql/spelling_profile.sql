SELECT table_name, column_name, count(*) FILTER (meaning = '') AS blank_rows,
       count(*) FILTER (meaning <> '' AND text <> trim(text, ' ' || chr(9))) AS padded_rows,
       count(*) FILTER (meaning = 'N/A') AS placeholder_rows, count(DISTINCT text) AS spelling_cnt,
       count(DISTINCT nullif(meaning, '')) AS value_cnt, max(length(rtrim(text, ' ')))::INT AS max_length
FROM (
    SELECT *, upper(trim(replace(text, chr(9), ' '), ' ')) AS meaning
    FROM (
        SELECT 'products', * FROM (UNPIVOT (SELECT brand_name, manufacturer FROM products) ON *)
        UNION ALL SELECT 'customers', * FROM (UNPIVOT (SELECT chain_name, region, city FROM customers) ON *)
        UNION ALL SELECT 'doctors', * FROM (UNPIVOT (SELECT specialty, lpu_name, region, city FROM doctors) ON *)
        UNION ALL SELECT 'employees', * FROM (UNPIVOT (SELECT territory FROM employees) ON *)
        UNION ALL SELECT 'warehouses', * FROM (UNPIVOT (SELECT region, city FROM warehouses) ON *)
    ) AS cells(table_name, column_name, text))
GROUP BY table_name, column_name
