-- Facts for every raw row against the stored dimensions plus this run's new members.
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
customer_rows AS (SELECT source_file, source_id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed FROM typed WHERE customer_email IS NOT NULL),
customer_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY customer_email
         ORDER BY source_file ASC, source_id ASC NULLS LAST, customer_first_name ASC NULLS FIRST, customer_last_name ASC NULLS FIRST, customer_age ASC NULLS FIRST, customer_country ASC NULLS FIRST, customer_postal_code ASC NULLS FIRST, customer_pet_type ASC NULLS FIRST, customer_pet_name ASC NULLS FIRST, customer_pet_breed ASC NULLS FIRST) AS rn
  FROM customer_rows WHERE customer_email IS NOT NULL
),
customer_dim AS (
  SELECT customer_id, customer_email FROM dim_customer
  UNION ALL
  SELECT CAST(b + row_number() OVER (ORDER BY customer_email) AS BIGINT), customer_email
  FROM (SELECT * FROM customer_firsts r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_customer s WHERE s.customer_email = r.customer_email)),
       (SELECT coalesce(max(customer_id), 0) AS b FROM dim_customer)
),
seller_rows AS (SELECT source_file, source_id, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code FROM typed WHERE seller_email IS NOT NULL),
seller_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY seller_email
         ORDER BY source_file ASC, source_id ASC NULLS LAST, seller_first_name ASC NULLS FIRST, seller_last_name ASC NULLS FIRST, seller_country ASC NULLS FIRST, seller_postal_code ASC NULLS FIRST) AS rn
  FROM seller_rows WHERE seller_email IS NOT NULL
),
seller_dim AS (
  SELECT seller_id, seller_email FROM dim_seller
  UNION ALL
  SELECT CAST(b + row_number() OVER (ORDER BY seller_email) AS BIGINT), seller_email
  FROM (SELECT * FROM seller_firsts r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_seller s WHERE s.seller_email = r.seller_email)),
       (SELECT coalesce(max(seller_id), 0) AS b FROM dim_seller)
),
product_rows AS (SELECT source_file, source_id, product_name, product_category, product_release_date, coalesce(product_brand, 'Unknown') AS product_brand, coalesce(product_color, 'Unknown') AS product_color, coalesce(product_size, 'Standard') AS product_size, product_price, product_quantity, pet_category, product_weight, product_material, product_description, product_rating, product_reviews, product_expiry_date FROM typed WHERE TRUE),
product_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY product_name, product_category, product_release_date, product_brand, product_color, product_size
         ORDER BY source_file ASC, source_id ASC NULLS LAST, product_price ASC NULLS FIRST, product_quantity ASC NULLS FIRST, pet_category ASC NULLS FIRST, product_weight ASC NULLS FIRST, product_material ASC NULLS FIRST, product_description ASC NULLS FIRST, product_rating ASC NULLS FIRST, product_reviews ASC NULLS FIRST, product_expiry_date ASC NULLS FIRST) AS rn
  FROM product_rows WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NOT NULL AND product_brand IS NOT NULL AND product_color IS NOT NULL AND product_size IS NOT NULL
),
product_dim AS (
  SELECT product_id, product_name, product_category, product_release_date, product_brand, product_color, product_size FROM dim_product
  UNION ALL
  SELECT CAST(b + row_number() OVER (ORDER BY product_name, product_category, product_release_date, product_brand, product_color, product_size) AS BIGINT), product_name, product_category, product_release_date, product_brand, product_color, product_size
  FROM (SELECT * FROM product_firsts r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_product s WHERE s.product_name = r.product_name AND s.product_category = r.product_category AND s.product_release_date = r.product_release_date AND s.product_brand = r.product_brand AND s.product_color = r.product_color AND s.product_size = r.product_size)),
       (SELECT coalesce(max(product_id), 0) AS b FROM dim_product)
),
store_rows AS (SELECT source_file, source_id, store_name, store_location, store_city, store_state, store_country, store_phone, store_email FROM typed WHERE store_email IS NOT NULL AND store_phone IS NOT NULL),
store_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY store_email, store_phone
         ORDER BY source_file ASC, source_id ASC NULLS LAST, store_name ASC NULLS FIRST, store_location ASC NULLS FIRST, store_city ASC NULLS FIRST, store_state ASC NULLS FIRST, store_country ASC NULLS FIRST) AS rn
  FROM store_rows WHERE store_email IS NOT NULL AND store_phone IS NOT NULL
),
store_dim AS (
  SELECT store_id, store_email, store_phone FROM dim_store
  UNION ALL
  SELECT CAST(b + row_number() OVER (ORDER BY store_email, store_phone) AS BIGINT), store_email, store_phone
  FROM (SELECT * FROM store_firsts r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_store s WHERE s.store_email = r.store_email AND s.store_phone = r.store_phone)),
       (SELECT coalesce(max(store_id), 0) AS b FROM dim_store)
),
supplier_rows AS (SELECT source_file, source_id, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country FROM typed WHERE supplier_email IS NOT NULL),
supplier_firsts AS (
  SELECT *, row_number() OVER (PARTITION BY supplier_email
         ORDER BY source_file ASC, source_id ASC NULLS LAST, supplier_name ASC NULLS FIRST, supplier_contact ASC NULLS FIRST, supplier_phone ASC NULLS FIRST, supplier_address ASC NULLS FIRST, supplier_city ASC NULLS FIRST, supplier_country ASC NULLS FIRST) AS rn
  FROM supplier_rows WHERE supplier_email IS NOT NULL
),
supplier_dim AS (
  SELECT supplier_id, supplier_email FROM dim_supplier
  UNION ALL
  SELECT CAST(b + row_number() OVER (ORDER BY supplier_email) AS BIGINT), supplier_email
  FROM (SELECT * FROM supplier_firsts r WHERE rn = 1 AND NOT EXISTS (SELECT 1 FROM dim_supplier s WHERE s.supplier_email = r.supplier_email)),
       (SELECT coalesce(max(supplier_id), 0) AS b FROM dim_supplier)
),
numbered AS (
  SELECT CAST((SELECT coalesce(max(sale_id), 0) FROM fact_sales) + row_number() OVER (ORDER BY source_file ASC, source_id ASC NULLS LAST, t_customer_first_name ASC NULLS FIRST, t_customer_last_name ASC NULLS FIRST, t_customer_age ASC NULLS FIRST, t_customer_email ASC NULLS FIRST, t_customer_country ASC NULLS FIRST, t_customer_postal_code ASC NULLS FIRST, t_customer_pet_type ASC NULLS FIRST, t_customer_pet_name ASC NULLS FIRST, t_customer_pet_breed ASC NULLS FIRST, t_seller_first_name ASC NULLS FIRST, t_seller_last_name ASC NULLS FIRST, t_seller_email ASC NULLS FIRST, t_seller_country ASC NULLS FIRST, t_seller_postal_code ASC NULLS FIRST, t_product_name ASC NULLS FIRST, t_product_category ASC NULLS FIRST, t_product_release_date ASC NULLS FIRST, t_product_brand ASC NULLS FIRST, t_product_color ASC NULLS FIRST, t_product_size ASC NULLS FIRST, t_product_price ASC NULLS FIRST, t_product_quantity ASC NULLS FIRST, t_pet_category ASC NULLS FIRST, t_product_weight ASC NULLS FIRST, t_product_material ASC NULLS FIRST, t_product_description ASC NULLS FIRST, t_product_rating ASC NULLS FIRST, t_product_reviews ASC NULLS FIRST, t_product_expiry_date ASC NULLS FIRST, t_store_name ASC NULLS FIRST, t_store_location ASC NULLS FIRST, t_store_city ASC NULLS FIRST, t_store_state ASC NULLS FIRST, t_store_country ASC NULLS FIRST, t_store_phone ASC NULLS FIRST, t_store_email ASC NULLS FIRST, t_supplier_name ASC NULLS FIRST, t_supplier_contact ASC NULLS FIRST, t_supplier_email ASC NULLS FIRST, t_supplier_phone ASC NULLS FIRST, t_supplier_address ASC NULLS FIRST, t_supplier_city ASC NULLS FIRST, t_supplier_country ASC NULLS FIRST, t_sale_date ASC NULLS FIRST, t_sale_customer_id ASC NULLS FIRST, t_sale_seller_id ASC NULLS FIRST, t_sale_product_id ASC NULLS FIRST, t_sale_quantity ASC NULLS FIRST, t_sale_total_price ASC NULLS FIRST) AS BIGINT) AS sale_id,
         customer_email, coalesce(product_brand, 'Unknown') AS product_brand, product_category, coalesce(product_color, 'Unknown') AS product_color, product_name, product_release_date, coalesce(product_size, 'Standard') AS product_size, seller_email, store_email, store_phone, supplier_email, sale_date, sale_quantity, sale_total_price, source_id
  FROM typed
)
SELECT f.sale_id, customer_d.customer_id, seller_d.seller_id, product_d.product_id, store_d.store_id, supplier_d.supplier_id, f.sale_date, f.sale_quantity, f.sale_total_price, f.source_id
FROM numbered f
LEFT JOIN customer_dim customer_d ON customer_d.customer_email = f.customer_email
LEFT JOIN seller_dim seller_d ON seller_d.seller_email = f.seller_email
LEFT JOIN product_dim product_d ON product_d.product_name = f.product_name AND product_d.product_category = f.product_category AND product_d.product_release_date = f.product_release_date AND product_d.product_brand = f.product_brand AND product_d.product_color = f.product_color AND product_d.product_size = f.product_size
LEFT JOIN store_dim store_d ON store_d.store_email = f.store_email AND store_d.store_phone = f.store_phone
LEFT JOIN supplier_dim supplier_d ON supplier_d.supplier_email = f.supplier_email
