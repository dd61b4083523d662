-- New product members from the raw rows, numbered after the stored ids.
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
rows AS (
  SELECT source_file, source_id, product_name, product_category, product_release_date, coalesce(product_brand, 'Unknown') AS product_brand, coalesce(product_color, 'Unknown') AS product_color, coalesce(product_size, 'Standard') AS product_size, product_price, product_quantity, pet_category, product_weight, product_material, product_description, product_rating, product_reviews, product_expiry_date FROM typed
),
usable AS (SELECT * FROM rows WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NOT NULL AND product_brand IS NOT NULL AND product_color IS NOT NULL AND product_size IS NOT NULL),
firsts AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, product_category, product_release_date, product_brand, product_color, product_size
                               ORDER BY source_file ASC, source_id ASC NULLS LAST, product_price ASC NULLS FIRST, product_quantity ASC NULLS FIRST, pet_category ASC NULLS FIRST, product_weight ASC NULLS FIRST, product_material ASC NULLS FIRST, product_description ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST, product_expiry_date ASC NULLS FIRST) AS rn
  FROM usable
),
fresh AS (
  SELECT r.* FROM firsts r
  WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_product s WHERE s.product_name = r.product_name AND s.product_category = r.product_category AND s.product_release_date = r.product_release_date AND s.product_brand = r.product_brand AND s.product_color = r.product_color AND s.product_size = r.product_size)
),
base AS (SELECT coalesce(max(product_id), 0) AS b FROM dim_product)
SELECT CAST(base.b + row_number() OVER (ORDER BY product_name ASC, product_category ASC, product_release_date ASC, product_brand ASC, product_color ASC, product_size ASC) AS BIGINT) AS product_id,
       product_name, product_category, product_release_date, product_brand, product_color, product_size, product_price, product_quantity, pet_category, product_weight, product_material, product_description, product_rating, product_reviews, product_expiry_date
FROM fresh, base
