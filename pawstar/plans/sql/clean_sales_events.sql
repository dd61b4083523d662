-- Accepted messages with the stream cleaning rules and defaults applied.
WITH ws AS (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars),
checked AS (
  SELECT msg_offset, payload,
         CASE WHEN payload IS NOT NULL AND json_valid(payload) THEN json_type(payload) = 'OBJECT' ELSE false END AS ok
  FROM sales_messages
),
decoded AS (
  SELECT msg_offset, CASE WHEN ok THEN NULL ELSE coalesce(payload, '') END AS corrupt_payload,
         CASE WHEN ok THEN json_extract_string(payload, '$.id') END AS id, CASE WHEN ok THEN json_extract_string(payload, '$.customer_first_name') END AS customer_first_name, CASE WHEN ok THEN json_extract_string(payload, '$.customer_last_name') END AS customer_last_name, CASE WHEN ok THEN json_extract_string(payload, '$.customer_age') END AS customer_age, CASE WHEN ok THEN json_extract_string(payload, '$.customer_email') END AS customer_email, CASE WHEN ok THEN json_extract_string(payload, '$.customer_country') END AS customer_country, CASE WHEN ok THEN json_extract_string(payload, '$.customer_postal_code') END AS customer_postal_code, CASE WHEN ok THEN json_extract_string(payload, '$.customer_pet_type') END AS customer_pet_type, CASE WHEN ok THEN json_extract_string(payload, '$.customer_pet_name') END AS customer_pet_name, CASE WHEN ok THEN json_extract_string(payload, '$.customer_pet_breed') END AS customer_pet_breed, CASE WHEN ok THEN json_extract_string(payload, '$.seller_first_name') END AS seller_first_name, CASE WHEN ok THEN json_extract_string(payload, '$.seller_last_name') END AS seller_last_name, CASE WHEN ok THEN json_extract_string(payload, '$.seller_email') END AS seller_email, CASE WHEN ok THEN json_extract_string(payload, '$.seller_country') END AS seller_country, CASE WHEN ok THEN json_extract_string(payload, '$.seller_postal_code') END AS seller_postal_code, CASE WHEN ok THEN json_extract_string(payload, '$.product_name') END AS product_name, CASE WHEN ok THEN json_extract_string(payload, '$.product_category') END AS product_category, CASE WHEN ok THEN json_extract_string(payload, '$.product_release_date') END AS product_release_date, CASE WHEN ok THEN json_extract_string(payload, '$.product_brand') END AS product_brand, CASE WHEN ok THEN json_extract_string(payload, '$.product_color') END AS product_color, CASE WHEN ok THEN json_extract_string(payload, '$.product_size') END AS product_size, CASE WHEN ok THEN json_extract_string(payload, '$.product_price') END AS product_price, CASE WHEN ok THEN json_extract_string(payload, '$.product_quantity') END AS product_quantity, CASE WHEN ok THEN json_extract_string(payload, '$.pet_category') END AS pet_category, CASE WHEN ok THEN json_extract_string(payload, '$.product_weight') END AS product_weight, CASE WHEN ok THEN json_extract_string(payload, '$.product_material') END AS product_material, CASE WHEN ok THEN json_extract_string(payload, '$.product_description') END AS product_description, CASE WHEN ok THEN json_extract_string(payload, '$.product_rating') END AS product_rating, CASE WHEN ok THEN json_extract_string(payload, '$.product_reviews') END AS product_reviews, CASE WHEN ok THEN json_extract_string(payload, '$.product_expiry_date') END AS product_expiry_date, CASE WHEN ok THEN json_extract_string(payload, '$.store_name') END AS store_name, CASE WHEN ok THEN json_extract_string(payload, '$.store_location') END AS store_location, CASE WHEN ok THEN json_extract_string(payload, '$.store_city') END AS store_city, CASE WHEN ok THEN json_extract_string(payload, '$.store_state') END AS store_state, CASE WHEN ok THEN json_extract_string(payload, '$.store_country') END AS store_country, CASE WHEN ok THEN json_extract_string(payload, '$.store_phone') END AS store_phone, CASE WHEN ok THEN json_extract_string(payload, '$.store_email') END AS store_email, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_name') END AS supplier_name, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_contact') END AS supplier_contact, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_email') END AS supplier_email, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_phone') END AS supplier_phone, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_address') END AS supplier_address, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_city') END AS supplier_city, CASE WHEN ok THEN json_extract_string(payload, '$.supplier_country') END AS supplier_country, CASE WHEN ok THEN json_extract_string(payload, '$.sale_date') END AS sale_date, CASE WHEN ok THEN json_extract_string(payload, '$.sale_customer_id') END AS sale_customer_id, CASE WHEN ok THEN json_extract_string(payload, '$.sale_seller_id') END AS sale_seller_id, CASE WHEN ok THEN json_extract_string(payload, '$.sale_product_id') END AS sale_product_id, CASE WHEN ok THEN json_extract_string(payload, '$.sale_quantity') END AS sale_quantity, CASE WHEN ok THEN json_extract_string(payload, '$.sale_total_price') END AS sale_total_price
  FROM checked
),
cleaned AS (
  SELECT msg_offset, corrupt_payload, nullif(trim(id, ws.chars), '') AS id,
         nullif(trim(customer_first_name, ws.chars), '') AS customer_first_name, nullif(trim(customer_last_name, ws.chars), '') AS customer_last_name, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(customer_age, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(customer_age, ws.chars) AS DOUBLE) END) AS INTEGER) AS customer_age, nullif(trim(customer_email, ws.chars), '') AS customer_email, nullif(trim(customer_country, ws.chars), '') AS customer_country, nullif(trim(customer_postal_code, ws.chars), '') AS customer_postal_code, nullif(trim(customer_pet_type, ws.chars), '') AS customer_pet_type, nullif(trim(customer_pet_name, ws.chars), '') AS customer_pet_name, nullif(trim(customer_pet_breed, ws.chars), '') AS customer_pet_breed, nullif(trim(seller_first_name, ws.chars), '') AS seller_first_name, nullif(trim(seller_last_name, ws.chars), '') AS seller_last_name, nullif(trim(seller_email, ws.chars), '') AS seller_email, nullif(trim(seller_country, ws.chars), '') AS seller_country, nullif(trim(seller_postal_code, ws.chars), '') AS seller_postal_code, nullif(trim(product_name, ws.chars), '') AS product_name, nullif(trim(product_category, ws.chars), '') AS product_category, coalesce(CASE WHEN regexp_full_match(product_release_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME(product_release_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%d.%m.%Y') AS DATE) END) AS product_release_date, coalesce(nullif(trim(product_brand, ws.chars), ''), 'Unknown') AS product_brand, coalesce(nullif(trim(product_color, ws.chars), ''), 'Unknown') AS product_color, coalesce(nullif(trim(product_size, ws.chars), ''), 'Standard') AS product_size, CASE WHEN regexp_full_match(trim(product_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_price, ws.chars) AS DOUBLE) END AS product_price, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(product_quantity, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_quantity, ws.chars) AS DOUBLE) END) AS INTEGER) AS product_quantity, nullif(trim(pet_category, ws.chars), '') AS pet_category, CASE WHEN regexp_full_match(trim(product_weight, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_weight, ws.chars) AS DOUBLE) END AS product_weight, nullif(trim(product_material, ws.chars), '') AS product_material, nullif(trim(product_description, ws.chars), '') AS product_description, CASE WHEN regexp_full_match(trim(product_rating, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_rating, ws.chars) AS DOUBLE) END AS product_rating, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(product_reviews, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_reviews, ws.chars) AS DOUBLE) END) AS INTEGER) AS product_reviews, coalesce(CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%d.%m.%Y') AS DATE) END) AS product_expiry_date, nullif(trim(store_name, ws.chars), '') AS store_name, nullif(trim(store_location, ws.chars), '') AS store_location, nullif(trim(store_city, ws.chars), '') AS store_city, nullif(trim(store_state, ws.chars), '') AS store_state, nullif(trim(store_country, ws.chars), '') AS store_country, nullif(trim(store_phone, ws.chars), '') AS store_phone, nullif(trim(store_email, ws.chars), '') AS store_email, nullif(trim(supplier_name, ws.chars), '') AS supplier_name, nullif(trim(supplier_contact, ws.chars), '') AS supplier_contact, nullif(trim(supplier_email, ws.chars), '') AS supplier_email, nullif(trim(supplier_phone, ws.chars), '') AS supplier_phone, nullif(trim(supplier_address, ws.chars), '') AS supplier_address, nullif(trim(supplier_city, ws.chars), '') AS supplier_city, nullif(trim(supplier_country, ws.chars), '') AS supplier_country, coalesce(CASE WHEN regexp_full_match(sale_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN CAST(TRY_STRPTIME(sale_date, '%Y-%m-%d') AS DATE) END, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}\.[0-9]{1,2}\.[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%d.%m.%Y') AS DATE) END) AS sale_date, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(sale_customer_id, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_customer_id, ws.chars) AS DOUBLE) END) AS INTEGER) AS sale_customer_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(sale_seller_id, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_seller_id, ws.chars) AS DOUBLE) END) AS INTEGER) AS sale_seller_id, TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(sale_product_id, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_product_id, ws.chars) AS DOUBLE) END) AS INTEGER) AS sale_product_id, coalesce(TRY_CAST(trunc(CASE WHEN regexp_full_match(trim(sale_quantity, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_quantity, ws.chars) AS DOUBLE) END) AS INTEGER), 0) AS sale_quantity, coalesce(CASE WHEN regexp_full_match(trim(sale_total_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_total_price, ws.chars) AS DOUBLE) END, 0.0) AS sale_total_price
  FROM decoded, ws
),
classified AS (
  SELECT *,
    CASE WHEN corrupt_payload IS NOT NULL THEN 'REJECTED'
         WHEN coalesce(length(customer_first_name) > 50, false) OR coalesce(length(customer_last_name) > 50, false) OR coalesce(length(customer_email) > 50, false) OR coalesce(length(customer_country) > 50, false) OR coalesce(length(customer_postal_code) > 50, false) OR coalesce(length(customer_pet_type) > 50, false) OR coalesce(length(customer_pet_name) > 50, false) OR coalesce(length(customer_pet_breed) > 50, false) OR coalesce(length(seller_first_name) > 50, false) OR coalesce(length(seller_last_name) > 50, false) OR coalesce(length(seller_email) > 50, false) OR coalesce(length(seller_country) > 50, false) OR coalesce(length(seller_postal_code) > 50, false) OR coalesce(length(product_name) > 50, false) OR coalesce(length(product_category) > 50, false) OR coalesce(length(product_brand) > 50, false) OR coalesce(length(product_color) > 50, false) OR coalesce(length(product_size) > 50, false) OR coalesce(length(pet_category) > 50, false) OR coalesce(length(product_material) > 50, false) OR coalesce(length(store_name) > 50, false) OR coalesce(length(store_location) > 50, false) OR coalesce(length(store_city) > 50, false) OR coalesce(length(store_state) > 50, false) OR coalesce(length(store_country) > 50, false) OR coalesce(length(store_phone) > 50, false) OR coalesce(length(store_email) > 50, false) OR coalesce(length(supplier_name) > 50, false) OR coalesce(length(supplier_contact) > 50, false) OR coalesce(length(supplier_email) > 50, false) OR coalesce(length(supplier_phone) > 50, false) OR coalesce(length(supplier_address) > 50, false) OR coalesce(length(supplier_city) > 50, false) OR coalesce(length(supplier_country) > 50, false) THEN 'REJECTED'
         ELSE 'OK' END AS status,
    CASE WHEN corrupt_payload IS NOT NULL THEN 'malformed'
         WHEN coalesce(length(customer_first_name) > 50, false) OR coalesce(length(customer_last_name) > 50, false) OR coalesce(length(customer_email) > 50, false) OR coalesce(length(customer_country) > 50, false) OR coalesce(length(customer_postal_code) > 50, false) OR coalesce(length(customer_pet_type) > 50, false) OR coalesce(length(customer_pet_name) > 50, false) OR coalesce(length(customer_pet_breed) > 50, false) OR coalesce(length(seller_first_name) > 50, false) OR coalesce(length(seller_last_name) > 50, false) OR coalesce(length(seller_email) > 50, false) OR coalesce(length(seller_country) > 50, false) OR coalesce(length(seller_postal_code) > 50, false) OR coalesce(length(product_name) > 50, false) OR coalesce(length(product_category) > 50, false) OR coalesce(length(product_brand) > 50, false) OR coalesce(length(product_color) > 50, false) OR coalesce(length(product_size) > 50, false) OR coalesce(length(pet_category) > 50, false) OR coalesce(length(product_material) > 50, false) OR coalesce(length(store_name) > 50, false) OR coalesce(length(store_location) > 50, false) OR coalesce(length(store_city) > 50, false) OR coalesce(length(store_state) > 50, false) OR coalesce(length(store_country) > 50, false) OR coalesce(length(store_phone) > 50, false) OR coalesce(length(store_email) > 50, false) OR coalesce(length(supplier_name) > 50, false) OR coalesce(length(supplier_contact) > 50, false) OR coalesce(length(supplier_email) > 50, false) OR coalesce(length(supplier_phone) > 50, false) OR coalesce(length(supplier_address) > 50, false) OR coalesce(length(supplier_city) > 50, false) OR coalesce(length(supplier_country) > 50, false) THEN 'too_long'
         WHEN sale_date IS NULL THEN 'no_sale_date'
         WHEN product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NULL THEN 'no_release_date'
    END AS reason
  FROM cleaned
),
events AS (SELECT * FROM classified WHERE status = 'OK')
SELECT msg_offset, id, customer_first_name, customer_last_name, customer_age, customer_email, customer_country, customer_postal_code, customer_pet_type, customer_pet_name, customer_pet_breed, seller_first_name, seller_last_name, seller_email, seller_country, seller_postal_code, product_name, product_category, product_release_date, product_brand, product_color, product_size, product_price, product_quantity, pet_category, product_weight, product_material, product_description, product_rating, product_reviews, product_expiry_date, store_name, store_location, store_city, store_state, store_country, store_phone, store_email, supplier_name, supplier_contact, supplier_email, supplier_phone, supplier_address, supplier_city, supplier_country, sale_date, sale_customer_id, sale_seller_id, sale_product_id, sale_quantity, sale_total_price FROM events
