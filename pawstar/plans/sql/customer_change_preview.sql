-- Stored customer attributes that an overwrite from the last raw row would change.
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
lasts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_email
            ORDER BY source_file DESC, source_id DESC NULLS LAST, customer_first_name DESC NULLS LAST, customer_last_name DESC NULLS LAST, customer_age DESC NULLS LAST, customer_country DESC NULLS LAST, customer_postal_code DESC NULLS LAST, customer_pet_type DESC NULLS LAST, customer_pet_name DESC NULLS LAST, customer_pet_breed DESC NULLS LAST) AS rn
  FROM typed WHERE customer_email IS NOT NULL
),
both_sides AS (
  SELECT c.customer_id, c.customer_email, c.customer_first_name AS o_customer_first_name, c.customer_last_name AS o_customer_last_name, c.customer_age AS o_customer_age, c.customer_country AS o_customer_country, c.customer_postal_code AS o_customer_postal_code, c.customer_pet_type AS o_customer_pet_type, c.customer_pet_name AS o_customer_pet_name, c.customer_pet_breed AS o_customer_pet_breed, l.customer_first_name AS n_customer_first_name, l.customer_last_name AS n_customer_last_name, l.customer_age AS n_customer_age, l.customer_country AS n_customer_country, l.customer_postal_code AS n_customer_postal_code, l.customer_pet_type AS n_customer_pet_type, l.customer_pet_name AS n_customer_pet_name, l.customer_pet_breed AS n_customer_pet_breed
  FROM dim_customer c JOIN lasts l ON l.customer_email = c.customer_email AND l.rn = 1
)
SELECT customer_id, customer_email, 'customer_first_name' AS column_name, CAST(o_customer_first_name AS VARCHAR) AS stored_value, CAST(n_customer_first_name AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_first_name IS DISTINCT FROM n_customer_first_name
UNION ALL
SELECT customer_id, customer_email, 'customer_last_name' AS column_name, CAST(o_customer_last_name AS VARCHAR) AS stored_value, CAST(n_customer_last_name AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_last_name IS DISTINCT FROM n_customer_last_name
UNION ALL
SELECT customer_id, customer_email, 'customer_age' AS column_name, CAST(o_customer_age AS VARCHAR) AS stored_value, CAST(n_customer_age AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_age IS DISTINCT FROM n_customer_age
UNION ALL
SELECT customer_id, customer_email, 'customer_country' AS column_name, CAST(o_customer_country AS VARCHAR) AS stored_value, CAST(n_customer_country AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_country IS DISTINCT FROM n_customer_country
UNION ALL
SELECT customer_id, customer_email, 'customer_postal_code' AS column_name, CAST(o_customer_postal_code AS VARCHAR) AS stored_value, CAST(n_customer_postal_code AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_postal_code IS DISTINCT FROM n_customer_postal_code
UNION ALL
SELECT customer_id, customer_email, 'customer_pet_type' AS column_name, CAST(o_customer_pet_type AS VARCHAR) AS stored_value, CAST(n_customer_pet_type AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_pet_type IS DISTINCT FROM n_customer_pet_type
UNION ALL
SELECT customer_id, customer_email, 'customer_pet_name' AS column_name, CAST(o_customer_pet_name AS VARCHAR) AS stored_value, CAST(n_customer_pet_name AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_pet_name IS DISTINCT FROM n_customer_pet_name
UNION ALL
SELECT customer_id, customer_email, 'customer_pet_breed' AS column_name, CAST(o_customer_pet_breed AS VARCHAR) AS stored_value, CAST(n_customer_pet_breed AS VARCHAR) AS new_value FROM both_sides WHERE o_customer_pet_breed IS DISTINCT FROM n_customer_pet_breed
