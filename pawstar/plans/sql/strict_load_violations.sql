-- Violations a strict load of the raw rows would raise, per table, rule and column.
WITH ws AS (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars),
typed AS (
  SELECT
    m.source_file,
    CAST(CASE WHEN regexp_full_match(trim(m.id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS BIGINT) AS source_id,
    m.customer_first_name,
    m.customer_last_name,
    CASE WHEN regexp_full_match(trim(m.customer_age, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.customer_age, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS customer_age,
    m.customer_email,
    m.customer_country,
    m.customer_postal_code,
    m.customer_pet_type,
    m.customer_pet_name,
    m.customer_pet_breed,
    m.seller_first_name,
    m.seller_last_name,
    m.seller_email,
    m.seller_country,
    m.seller_postal_code,
    m.product_name,
    m.product_category,
    CASE WHEN regexp_full_match(m.product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(m.product_release_date, '%m/%d/%Y') AS DATE) END AS product_release_date,
    m.product_brand,
    m.product_color,
    m.product_size,
    CASE WHEN regexp_full_match(trim(m.product_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(m.product_price, ws.chars) AS DOUBLE) END AS product_price,
    CASE WHEN regexp_full_match(trim(m.product_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.product_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS product_quantity,
    m.pet_category,
    CASE WHEN regexp_full_match(trim(m.product_weight, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(m.product_weight, ws.chars) AS DOUBLE) END AS product_weight,
    m.product_material,
    m.product_description,
    CASE WHEN regexp_full_match(trim(m.product_rating, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(m.product_rating, ws.chars) AS DOUBLE) END AS product_rating,
    CASE WHEN regexp_full_match(trim(m.product_reviews, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.product_reviews, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS product_reviews,
    CASE WHEN regexp_full_match(m.product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(m.product_expiry_date, '%m/%d/%Y') AS DATE) END AS product_expiry_date,
    m.store_name,
    m.store_location,
    m.store_city,
    m.store_state,
    m.store_country,
    m.store_phone,
    m.store_email,
    m.supplier_name,
    m.supplier_contact,
    m.supplier_email,
    m.supplier_phone,
    m.supplier_address,
    m.supplier_city,
    m.supplier_country,
    CASE WHEN regexp_full_match(m.sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(m.sale_date, '%m/%d/%Y') AS DATE) END AS sale_date,
    CASE WHEN regexp_full_match(trim(m.sale_customer_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.sale_customer_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sale_customer_id,
    CASE WHEN regexp_full_match(trim(m.sale_seller_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.sale_seller_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sale_seller_id,
    CASE WHEN regexp_full_match(trim(m.sale_product_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.sale_product_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sale_product_id,
    CASE WHEN regexp_full_match(trim(m.sale_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(m.sale_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS sale_quantity,
    CASE WHEN regexp_full_match(trim(m.sale_total_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(m.sale_total_price, ws.chars) AS DOUBLE) END AS sale_total_price,
    m.customer_first_name AS t_customer_first_name, m.customer_last_name AS t_customer_last_name, m.customer_age AS t_customer_age, m.customer_email AS t_customer_email, m.customer_country AS t_customer_country, m.customer_postal_code AS t_customer_postal_code, m.customer_pet_type AS t_customer_pet_type, m.customer_pet_name AS t_customer_pet_name, m.customer_pet_breed AS t_customer_pet_breed, m.seller_first_name AS t_seller_first_name, m.seller_last_name AS t_seller_last_name, m.seller_email AS t_seller_email, m.seller_country AS t_seller_country, m.seller_postal_code AS t_seller_postal_code, m.product_name AS t_product_name, m.product_category AS t_product_category, m.product_release_date AS t_product_release_date, m.product_brand AS t_product_brand, m.product_color AS t_product_color, m.product_size AS t_product_size, m.product_price AS t_product_price, m.product_quantity AS t_product_quantity, m.pet_category AS t_pet_category, m.product_weight AS t_product_weight, m.product_material AS t_product_material, m.product_description AS t_product_description, m.product_rating AS t_product_rating, m.product_reviews AS t_product_reviews, m.product_expiry_date AS t_product_expiry_date, m.store_name AS t_store_name, m.store_location AS t_store_location, m.store_city AS t_store_city, m.store_state AS t_store_state, m.store_country AS t_store_country, m.store_phone AS t_store_phone, m.store_email AS t_store_email, m.supplier_name AS t_supplier_name, m.supplier_contact AS t_supplier_contact, m.supplier_email AS t_supplier_email, m.supplier_phone AS t_supplier_phone, m.supplier_address AS t_supplier_address, m.supplier_city AS t_supplier_city, m.supplier_country AS t_supplier_country, m.sale_date AS t_sale_date, m.sale_customer_id AS t_sale_customer_id, m.sale_seller_id AS t_sale_seller_id, m.sale_product_id AS t_sale_product_id, m.sale_quantity AS t_sale_quantity, m.sale_total_price AS t_sale_total_price
  FROM mock_sales m, ws
),
v(table_name, rule, column_name, violating_rows) AS (
SELECT 'dim_customer', 'not_null', 'customer_email', count(*) FROM typed WHERE customer_email IS NULL
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_first_name', count(*) FROM typed WHERE length(customer_first_name) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_last_name', count(*) FROM typed WHERE length(customer_last_name) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_email', count(*) FROM typed WHERE length(customer_email) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_country', count(*) FROM typed WHERE length(customer_country) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_postal_code', count(*) FROM typed WHERE length(customer_postal_code) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_pet_type', count(*) FROM typed WHERE length(customer_pet_type) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_pet_name', count(*) FROM typed WHERE length(customer_pet_name) > 50
UNION ALL
SELECT 'dim_customer', 'too_long', 'customer_pet_breed', count(*) FROM typed WHERE length(customer_pet_breed) > 50
UNION ALL
SELECT 'dim_customer', 'unique', 'customer_email', coalesce(sum(n), 0) FROM (SELECT customer_email, count(*) AS n FROM typed WHERE customer_email IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'dim_seller', 'not_null', 'seller_email', count(*) FROM typed WHERE seller_email IS NULL
UNION ALL
SELECT 'dim_seller', 'too_long', 'seller_first_name', count(*) FROM typed WHERE length(seller_first_name) > 50
UNION ALL
SELECT 'dim_seller', 'too_long', 'seller_last_name', count(*) FROM typed WHERE length(seller_last_name) > 50
UNION ALL
SELECT 'dim_seller', 'too_long', 'seller_email', count(*) FROM typed WHERE length(seller_email) > 50
UNION ALL
SELECT 'dim_seller', 'too_long', 'seller_country', count(*) FROM typed WHERE length(seller_country) > 50
UNION ALL
SELECT 'dim_seller', 'too_long', 'seller_postal_code', count(*) FROM typed WHERE length(seller_postal_code) > 50
UNION ALL
SELECT 'dim_seller', 'unique', 'seller_email', coalesce(sum(n), 0) FROM (SELECT seller_email, count(*) AS n FROM typed WHERE seller_email IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product', 'not_null', 'product_name', count(*) FROM typed WHERE product_name IS NULL
UNION ALL
SELECT 'dim_product', 'not_null', 'product_category', count(*) FROM typed WHERE product_category IS NULL
UNION ALL
SELECT 'dim_product', 'not_null', 'product_release_date', count(*) FROM typed WHERE product_release_date IS NULL
UNION ALL
SELECT 'dim_product', 'not_null', 'product_brand', count(*) FROM typed WHERE product_brand IS NULL
UNION ALL
SELECT 'dim_product', 'not_null', 'product_color', count(*) FROM typed WHERE product_color IS NULL
UNION ALL
SELECT 'dim_product', 'not_null', 'product_size', count(*) FROM typed WHERE product_size IS NULL
UNION ALL
SELECT 'dim_product', 'too_long', 'product_name', count(*) FROM typed WHERE length(product_name) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'product_category', count(*) FROM typed WHERE length(product_category) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'product_brand', count(*) FROM typed WHERE length(product_brand) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'product_color', count(*) FROM typed WHERE length(product_color) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'product_size', count(*) FROM typed WHERE length(product_size) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'pet_category', count(*) FROM typed WHERE length(pet_category) > 50
UNION ALL
SELECT 'dim_product', 'too_long', 'product_material', count(*) FROM typed WHERE length(product_material) > 50
UNION ALL
SELECT 'dim_product', 'unique', 'product_name,product_category,product_release_date,product_brand,product_color,product_size', coalesce(sum(n), 0) FROM (SELECT product_name, product_category, product_release_date, product_brand, product_color, product_size, count(*) AS n FROM typed WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NOT NULL AND product_brand IS NOT NULL AND product_color IS NOT NULL AND product_size IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'dim_store', 'too_long', 'store_name', count(*) FROM typed WHERE length(store_name) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_location', count(*) FROM typed WHERE length(store_location) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_city', count(*) FROM typed WHERE length(store_city) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_state', count(*) FROM typed WHERE length(store_state) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_country', count(*) FROM typed WHERE length(store_country) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_phone', count(*) FROM typed WHERE length(store_phone) > 50
UNION ALL
SELECT 'dim_store', 'too_long', 'store_email', count(*) FROM typed WHERE length(store_email) > 50
UNION ALL
SELECT 'dim_store', 'unique', 'store_email,store_phone', coalesce(sum(n), 0) FROM (SELECT store_email, store_phone, count(*) AS n FROM typed WHERE store_email IS NOT NULL AND store_phone IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
UNION ALL
SELECT 'dim_supplier' AS table_name, 'not_null' AS rule, 'supplier_email' AS column_name, count(*) AS violating_rows FROM typed WHERE supplier_email IS NOT NULL AND supplier_email IS NULL
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_name', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_name) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_contact', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_contact) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_email', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_email) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_phone', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_phone) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_address', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_address) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_city', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_city) > 50
UNION ALL
SELECT 'dim_supplier', 'too_long', 'supplier_country', count(*) FROM typed WHERE supplier_email IS NOT NULL AND length(supplier_country) > 50
UNION ALL
SELECT 'dim_supplier', 'unique', 'supplier_email', coalesce(sum(n), 0) FROM (SELECT supplier_email, count(*) AS n FROM typed WHERE supplier_email IS NOT NULL AND supplier_email IS NOT NULL GROUP BY ALL HAVING count(*) > 1)
)
SELECT table_name, rule, column_name, CAST(violating_rows AS BIGINT) AS violating_rows FROM v WHERE violating_rows > 0
