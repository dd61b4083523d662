-- Per record column, rows typed differently by the batch and the stream rules.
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
)
SELECT 'customer_first_name' AS column_name, CAST(count(*) FILTER (WHERE (customer_first_name) IS DISTINCT FROM (nullif(trim(t_customer_first_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_last_name' AS column_name, CAST(count(*) FILTER (WHERE (customer_last_name) IS DISTINCT FROM (nullif(trim(t_customer_last_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_age' AS column_name, CAST(count(*) FILTER (WHERE (customer_age) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_customer_age, ws.chars) <> '' THEN t_customer_age END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_customer_age, ws.chars) <> '' THEN t_customer_age END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_email' AS column_name, CAST(count(*) FILTER (WHERE (customer_email) IS DISTINCT FROM (nullif(trim(t_customer_email, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_country' AS column_name, CAST(count(*) FILTER (WHERE (customer_country) IS DISTINCT FROM (nullif(trim(t_customer_country, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_postal_code' AS column_name, CAST(count(*) FILTER (WHERE (customer_postal_code) IS DISTINCT FROM (nullif(trim(t_customer_postal_code, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_pet_type' AS column_name, CAST(count(*) FILTER (WHERE (customer_pet_type) IS DISTINCT FROM (nullif(trim(t_customer_pet_type, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_pet_name' AS column_name, CAST(count(*) FILTER (WHERE (customer_pet_name) IS DISTINCT FROM (nullif(trim(t_customer_pet_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'customer_pet_breed' AS column_name, CAST(count(*) FILTER (WHERE (customer_pet_breed) IS DISTINCT FROM (nullif(trim(t_customer_pet_breed, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'seller_first_name' AS column_name, CAST(count(*) FILTER (WHERE (seller_first_name) IS DISTINCT FROM (nullif(trim(t_seller_first_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'seller_last_name' AS column_name, CAST(count(*) FILTER (WHERE (seller_last_name) IS DISTINCT FROM (nullif(trim(t_seller_last_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'seller_email' AS column_name, CAST(count(*) FILTER (WHERE (seller_email) IS DISTINCT FROM (nullif(trim(t_seller_email, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'seller_country' AS column_name, CAST(count(*) FILTER (WHERE (seller_country) IS DISTINCT FROM (nullif(trim(t_seller_country, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'seller_postal_code' AS column_name, CAST(count(*) FILTER (WHERE (seller_postal_code) IS DISTINCT FROM (nullif(trim(t_seller_postal_code, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_name' AS column_name, CAST(count(*) FILTER (WHERE (product_name) IS DISTINCT FROM (nullif(trim(t_product_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_category' AS column_name, CAST(count(*) FILTER (WHERE (product_category) IS DISTINCT FROM (nullif(trim(t_product_category, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_release_date' AS column_name, CAST(count(*) FILTER (WHERE (product_release_date) IS DISTINCT FROM (coalesce(CASE WHEN regexp_full_match((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_release_date, ws.chars) <> '' THEN t_product_release_date END), '%d.%m.%Y') AS DATE) END))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_brand' AS column_name, CAST(count(*) FILTER (WHERE (coalesce(product_brand, 'Unknown')) IS DISTINCT FROM (coalesce(nullif(trim(t_product_brand, ws.chars), ''), 'Unknown'))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_color' AS column_name, CAST(count(*) FILTER (WHERE (coalesce(product_color, 'Unknown')) IS DISTINCT FROM (coalesce(nullif(trim(t_product_color, ws.chars), ''), 'Unknown'))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_size' AS column_name, CAST(count(*) FILTER (WHERE (coalesce(product_size, 'Standard')) IS DISTINCT FROM (coalesce(nullif(trim(t_product_size, ws.chars), ''), 'Standard'))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_price' AS column_name, CAST(count(*) FILTER (WHERE (product_price) IS DISTINCT FROM (CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_product_price, ws.chars) <> '' THEN t_product_price END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_product_price, ws.chars) <> '' THEN t_product_price END), ws.chars) AS DOUBLE) END)) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_quantity' AS column_name, CAST(count(*) FILTER (WHERE (product_quantity) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_product_quantity, ws.chars) <> '' THEN t_product_quantity END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_product_quantity, ws.chars) <> '' THEN t_product_quantity END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'pet_category' AS column_name, CAST(count(*) FILTER (WHERE (pet_category) IS DISTINCT FROM (nullif(trim(t_pet_category, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_weight' AS column_name, CAST(count(*) FILTER (WHERE (product_weight) IS DISTINCT FROM (CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_product_weight, ws.chars) <> '' THEN t_product_weight END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_product_weight, ws.chars) <> '' THEN t_product_weight END), ws.chars) AS DOUBLE) END)) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_material' AS column_name, CAST(count(*) FILTER (WHERE (product_material) IS DISTINCT FROM (nullif(trim(t_product_material, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_description' AS column_name, CAST(count(*) FILTER (WHERE (product_description) IS DISTINCT FROM (nullif(trim(t_product_description, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_rating' AS column_name, CAST(count(*) FILTER (WHERE (product_rating) IS DISTINCT FROM (CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_product_rating, ws.chars) <> '' THEN t_product_rating END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_product_rating, ws.chars) <> '' THEN t_product_rating END), ws.chars) AS DOUBLE) END)) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_reviews' AS column_name, CAST(count(*) FILTER (WHERE (product_reviews) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_product_reviews, ws.chars) <> '' THEN t_product_reviews END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_product_reviews, ws.chars) <> '' THEN t_product_reviews END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'product_expiry_date' AS column_name, CAST(count(*) FILTER (WHERE (product_expiry_date) IS DISTINCT FROM (coalesce(CASE WHEN regexp_full_match((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_product_expiry_date, ws.chars) <> '' THEN t_product_expiry_date END), '%d.%m.%Y') AS DATE) END))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_name' AS column_name, CAST(count(*) FILTER (WHERE (store_name) IS DISTINCT FROM (nullif(trim(t_store_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_location' AS column_name, CAST(count(*) FILTER (WHERE (store_location) IS DISTINCT FROM (nullif(trim(t_store_location, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_city' AS column_name, CAST(count(*) FILTER (WHERE (store_city) IS DISTINCT FROM (nullif(trim(t_store_city, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_state' AS column_name, CAST(count(*) FILTER (WHERE (store_state) IS DISTINCT FROM (nullif(trim(t_store_state, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_country' AS column_name, CAST(count(*) FILTER (WHERE (store_country) IS DISTINCT FROM (nullif(trim(t_store_country, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_phone' AS column_name, CAST(count(*) FILTER (WHERE (store_phone) IS DISTINCT FROM (nullif(trim(t_store_phone, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'store_email' AS column_name, CAST(count(*) FILTER (WHERE (store_email) IS DISTINCT FROM (nullif(trim(t_store_email, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_name' AS column_name, CAST(count(*) FILTER (WHERE (supplier_name) IS DISTINCT FROM (nullif(trim(t_supplier_name, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_contact' AS column_name, CAST(count(*) FILTER (WHERE (supplier_contact) IS DISTINCT FROM (nullif(trim(t_supplier_contact, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_email' AS column_name, CAST(count(*) FILTER (WHERE (supplier_email) IS DISTINCT FROM (nullif(trim(t_supplier_email, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_phone' AS column_name, CAST(count(*) FILTER (WHERE (supplier_phone) IS DISTINCT FROM (nullif(trim(t_supplier_phone, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_address' AS column_name, CAST(count(*) FILTER (WHERE (supplier_address) IS DISTINCT FROM (nullif(trim(t_supplier_address, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_city' AS column_name, CAST(count(*) FILTER (WHERE (supplier_city) IS DISTINCT FROM (nullif(trim(t_supplier_city, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'supplier_country' AS column_name, CAST(count(*) FILTER (WHERE (supplier_country) IS DISTINCT FROM (nullif(trim(t_supplier_country, ws.chars), ''))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_date' AS column_name, CAST(count(*) FILTER (WHERE (sale_date) IS DISTINCT FROM (coalesce(CASE WHEN regexp_full_match((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME((CASE WHEN trim(t_sale_date, ws.chars) <> '' THEN t_sale_date END), '%d.%m.%Y') AS DATE) END))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_customer_id' AS column_name, CAST(count(*) FILTER (WHERE (sale_customer_id) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_sale_customer_id, ws.chars) <> '' THEN t_sale_customer_id END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_sale_customer_id, ws.chars) <> '' THEN t_sale_customer_id END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_seller_id' AS column_name, CAST(count(*) FILTER (WHERE (sale_seller_id) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_sale_seller_id, ws.chars) <> '' THEN t_sale_seller_id END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_sale_seller_id, ws.chars) <> '' THEN t_sale_seller_id END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_product_id' AS column_name, CAST(count(*) FILTER (WHERE (sale_product_id) IS DISTINCT FROM (TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_sale_product_id, ws.chars) <> '' THEN t_sale_product_id END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_sale_product_id, ws.chars) <> '' THEN t_sale_product_id END), ws.chars) AS DOUBLE) END) AS INTEGER))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_quantity' AS column_name, CAST(count(*) FILTER (WHERE (sale_quantity) IS DISTINCT FROM (coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_sale_quantity, ws.chars) <> '' THEN t_sale_quantity END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_sale_quantity, ws.chars) <> '' THEN t_sale_quantity END), ws.chars) AS DOUBLE) END) AS INTEGER), 0))) AS BIGINT) AS differing_rows FROM typed, ws
UNION ALL
SELECT 'sale_total_price' AS column_name, CAST(count(*) FILTER (WHERE (sale_total_price) IS DISTINCT FROM (coalesce(CASE WHEN regexp_full_match(trim((CASE WHEN trim(t_sale_total_price, ws.chars) <> '' THEN t_sale_total_price END), ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim((CASE WHEN trim(t_sale_total_price, ws.chars) <> '' THEN t_sale_total_price END), ws.chars) AS DOUBLE) END, 0.0))) AS BIGINT) AS differing_rows FROM typed, ws
