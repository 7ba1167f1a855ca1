WITH names AS (
    SELECT unnest(['dim_region', 'dim_territory', 'dim_chain', 'dim_manufacturer', 'dim_specialty']) AS dimension)
SELECT dimension, k AS member_key, id AS member_id, name FROM member_lists JOIN names USING (dimension)
UNION ALL SELECT dimension, -1, 'N/A', 'N/A' FROM names
