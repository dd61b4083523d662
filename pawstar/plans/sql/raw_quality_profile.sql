-- Per raw column: NULL, blank, padded, untypable and over-long value counts.
WITH ws AS (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars)
SELECT 'id' AS column_name, 'bigint' AS target_type,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(id, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(id, ws.chars) <> '' AND trim(id, ws.chars) <> id) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE id IS NOT NULL AND trim(id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(id) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_first_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_first_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_first_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_first_name, ws.chars) <> '' AND trim(customer_first_name, ws.chars) <> customer_first_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_first_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_last_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_last_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_last_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_last_name, ws.chars) <> '' AND trim(customer_last_name, ws.chars) <> customer_last_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_last_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_age' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE customer_age IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_age, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_age, ws.chars) <> '' AND trim(customer_age, ws.chars) <> customer_age) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE customer_age IS NOT NULL AND trim(customer_age, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(customer_age, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(customer_age, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_age) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_email' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_email IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_email, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_email, ws.chars) <> '' AND trim(customer_email, ws.chars) <> customer_email) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_email) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_country' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_country IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_country, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_country, ws.chars) <> '' AND trim(customer_country, ws.chars) <> customer_country) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_country) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_postal_code' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_postal_code IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_postal_code, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_postal_code, ws.chars) <> '' AND trim(customer_postal_code, ws.chars) <> customer_postal_code) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_postal_code) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_pet_type' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_pet_type IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_type, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_type, ws.chars) <> '' AND trim(customer_pet_type, ws.chars) <> customer_pet_type) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_pet_type) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_pet_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_pet_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_name, ws.chars) <> '' AND trim(customer_pet_name, ws.chars) <> customer_pet_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_pet_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'customer_pet_breed' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE customer_pet_breed IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_breed, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(customer_pet_breed, ws.chars) <> '' AND trim(customer_pet_breed, ws.chars) <> customer_pet_breed) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(customer_pet_breed) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'seller_first_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE seller_first_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(seller_first_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(seller_first_name, ws.chars) <> '' AND trim(seller_first_name, ws.chars) <> seller_first_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(seller_first_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'seller_last_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE seller_last_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(seller_last_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(seller_last_name, ws.chars) <> '' AND trim(seller_last_name, ws.chars) <> seller_last_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(seller_last_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'seller_email' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE seller_email IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(seller_email, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(seller_email, ws.chars) <> '' AND trim(seller_email, ws.chars) <> seller_email) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(seller_email) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'seller_country' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE seller_country IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(seller_country, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(seller_country, ws.chars) <> '' AND trim(seller_country, ws.chars) <> seller_country) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(seller_country) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'seller_postal_code' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE seller_postal_code IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(seller_postal_code, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(seller_postal_code, ws.chars) <> '' AND trim(seller_postal_code, ws.chars) <> seller_postal_code) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(seller_postal_code) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_name, ws.chars) <> '' AND trim(product_name, ws.chars) <> product_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_category' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_category IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_category, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_category, ws.chars) <> '' AND trim(product_category, ws.chars) <> product_category) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_category) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_release_date' AS column_name, 'date' AS target_type,
       CAST(count(*) FILTER (WHERE product_release_date IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_release_date, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_release_date, ws.chars) <> '' AND trim(product_release_date, ws.chars) <> product_release_date) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_release_date IS NOT NULL AND trim(product_release_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_release_date) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_brand' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_brand IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_brand, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_brand, ws.chars) <> '' AND trim(product_brand, ws.chars) <> product_brand) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_brand) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_color' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_color IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_color, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_color, ws.chars) <> '' AND trim(product_color, ws.chars) <> product_color) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_color) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_size' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_size IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_size, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_size, ws.chars) <> '' AND trim(product_size, ws.chars) <> product_size) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_size) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_price' AS column_name, 'double' AS target_type,
       CAST(count(*) FILTER (WHERE product_price IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_price, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_price, ws.chars) <> '' AND trim(product_price, ws.chars) <> product_price) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_price IS NOT NULL AND trim(product_price, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_price, ws.chars) AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_price) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_quantity' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE product_quantity IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_quantity, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_quantity, ws.chars) <> '' AND trim(product_quantity, ws.chars) <> product_quantity) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_quantity IS NOT NULL AND trim(product_quantity, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(product_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_quantity) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'pet_category' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE pet_category IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(pet_category, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(pet_category, ws.chars) <> '' AND trim(pet_category, ws.chars) <> pet_category) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(pet_category) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_weight' AS column_name, 'double' AS target_type,
       CAST(count(*) FILTER (WHERE product_weight IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_weight, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_weight, ws.chars) <> '' AND trim(product_weight, ws.chars) <> product_weight) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_weight IS NOT NULL AND trim(product_weight, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_weight, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_weight, ws.chars) AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_weight) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_material' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_material IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_material, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_material, ws.chars) <> '' AND trim(product_material, ws.chars) <> product_material) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_material) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_description' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE product_description IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_description, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_description, ws.chars) <> '' AND trim(product_description, ws.chars) <> product_description) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_description) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_rating' AS column_name, 'double' AS target_type,
       CAST(count(*) FILTER (WHERE product_rating IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_rating, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_rating, ws.chars) <> '' AND trim(product_rating, ws.chars) <> product_rating) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_rating IS NOT NULL AND trim(product_rating, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_rating, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_rating, ws.chars) AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_rating) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_reviews' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE product_reviews IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_reviews, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_reviews, ws.chars) <> '' AND trim(product_reviews, ws.chars) <> product_reviews) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_reviews IS NOT NULL AND trim(product_reviews, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_reviews, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(product_reviews, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_reviews) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'product_expiry_date' AS column_name, 'date' AS target_type,
       CAST(count(*) FILTER (WHERE product_expiry_date IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(product_expiry_date, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(product_expiry_date, ws.chars) <> '' AND trim(product_expiry_date, ws.chars) <> product_expiry_date) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE product_expiry_date IS NOT NULL AND trim(product_expiry_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(product_expiry_date) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_name, ws.chars) <> '' AND trim(store_name, ws.chars) <> store_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_location' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_location IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_location, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_location, ws.chars) <> '' AND trim(store_location, ws.chars) <> store_location) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_location) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_city' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_city IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_city, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_city, ws.chars) <> '' AND trim(store_city, ws.chars) <> store_city) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_city) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_state' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_state IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_state, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_state, ws.chars) <> '' AND trim(store_state, ws.chars) <> store_state) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_state) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_country' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_country IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_country, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_country, ws.chars) <> '' AND trim(store_country, ws.chars) <> store_country) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_country) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_phone' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_phone IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_phone, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_phone, ws.chars) <> '' AND trim(store_phone, ws.chars) <> store_phone) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_phone) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'store_email' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE store_email IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(store_email, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(store_email, ws.chars) <> '' AND trim(store_email, ws.chars) <> store_email) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(store_email) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_name' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_name IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_name, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_name, ws.chars) <> '' AND trim(supplier_name, ws.chars) <> supplier_name) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_name) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_contact' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_contact IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_contact, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_contact, ws.chars) <> '' AND trim(supplier_contact, ws.chars) <> supplier_contact) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_contact) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_email' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_email IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_email, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_email, ws.chars) <> '' AND trim(supplier_email, ws.chars) <> supplier_email) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_email) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_phone' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_phone IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_phone, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_phone, ws.chars) <> '' AND trim(supplier_phone, ws.chars) <> supplier_phone) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_phone) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_address' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_address IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_address, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_address, ws.chars) <> '' AND trim(supplier_address, ws.chars) <> supplier_address) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_address) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_city' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_city IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_city, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_city, ws.chars) <> '' AND trim(supplier_city, ws.chars) <> supplier_city) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_city) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'supplier_country' AS column_name, 'string' AS target_type,
       CAST(count(*) FILTER (WHERE supplier_country IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(supplier_country, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(supplier_country, ws.chars) <> '' AND trim(supplier_country, ws.chars) <> supplier_country) AS BIGINT) AS padded_count,
       CAST(0 AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(supplier_country) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_date' AS column_name, 'date' AS target_type,
       CAST(count(*) FILTER (WHERE sale_date IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_date, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_date, ws.chars) <> '' AND trim(sale_date, ws.chars) <> sale_date) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_date IS NOT NULL AND trim(sale_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_date) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_customer_id' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE sale_customer_id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_customer_id, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_customer_id, ws.chars) <> '' AND trim(sale_customer_id, ws.chars) <> sale_customer_id) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_customer_id IS NOT NULL AND trim(sale_customer_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_customer_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_customer_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_customer_id) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_seller_id' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE sale_seller_id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_seller_id, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_seller_id, ws.chars) <> '' AND trim(sale_seller_id, ws.chars) <> sale_seller_id) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_seller_id IS NOT NULL AND trim(sale_seller_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_seller_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_seller_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_seller_id) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_product_id' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE sale_product_id IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_product_id, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_product_id, ws.chars) <> '' AND trim(sale_product_id, ws.chars) <> sale_product_id) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_product_id IS NOT NULL AND trim(sale_product_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_product_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_product_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_product_id) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_quantity' AS column_name, 'int' AS target_type,
       CAST(count(*) FILTER (WHERE sale_quantity IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_quantity, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_quantity, ws.chars) <> '' AND trim(sale_quantity, ws.chars) <> sale_quantity) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_quantity IS NOT NULL AND trim(sale_quantity, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_quantity) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
UNION ALL
SELECT 'sale_total_price' AS column_name, 'double' AS target_type,
       CAST(count(*) FILTER (WHERE sale_total_price IS NULL) AS BIGINT) AS null_count,
       CAST(count(*) FILTER (WHERE trim(sale_total_price, ws.chars) = '') AS BIGINT) AS blank_count,
       CAST(count(*) FILTER (WHERE trim(sale_total_price, ws.chars) <> '' AND trim(sale_total_price, ws.chars) <> sale_total_price) AS BIGINT) AS padded_count,
       CAST(count(*) FILTER (WHERE sale_total_price IS NOT NULL AND trim(sale_total_price, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_total_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_total_price, ws.chars) AS DOUBLE) END) IS NULL) AS BIGINT) AS bad_count,
       CAST(count(*) FILTER (WHERE length(sale_total_price) > 50) AS BIGINT) AS long_count
FROM mock_sales, ws
