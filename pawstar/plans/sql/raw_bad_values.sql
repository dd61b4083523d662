-- Raw values that are not blank but cannot be typed, one row per value.
WITH ws AS (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars)
SELECT source_file, id, 'id' AS column_name, id AS raw_value FROM mock_sales, ws WHERE id IS NOT NULL AND trim(id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'customer_age' AS column_name, customer_age AS raw_value FROM mock_sales, ws WHERE customer_age IS NOT NULL AND trim(customer_age, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(customer_age, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(customer_age, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_release_date' AS column_name, product_release_date AS raw_value FROM mock_sales, ws WHERE product_release_date IS NOT NULL AND trim(product_release_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(product_release_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_release_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_price' AS column_name, product_price AS raw_value FROM mock_sales, ws WHERE product_price IS NOT NULL AND trim(product_price, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_price, ws.chars) AS DOUBLE) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_quantity' AS column_name, product_quantity AS raw_value FROM mock_sales, ws WHERE product_quantity IS NOT NULL AND trim(product_quantity, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(product_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_weight' AS column_name, product_weight AS raw_value FROM mock_sales, ws WHERE product_weight IS NOT NULL AND trim(product_weight, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_weight, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_weight, ws.chars) AS DOUBLE) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_rating' AS column_name, product_rating AS raw_value FROM mock_sales, ws WHERE product_rating IS NOT NULL AND trim(product_rating, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_rating, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(product_rating, ws.chars) AS DOUBLE) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_reviews' AS column_name, product_reviews AS raw_value FROM mock_sales, ws WHERE product_reviews IS NOT NULL AND trim(product_reviews, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(product_reviews, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(product_reviews, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'product_expiry_date' AS column_name, product_expiry_date AS raw_value FROM mock_sales, ws WHERE product_expiry_date IS NOT NULL AND trim(product_expiry_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(product_expiry_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(product_expiry_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_date' AS column_name, sale_date AS raw_value FROM mock_sales, ws WHERE sale_date IS NOT NULL AND trim(sale_date, ws.chars) <> '' AND (CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_customer_id' AS column_name, sale_customer_id AS raw_value FROM mock_sales, ws WHERE sale_customer_id IS NOT NULL AND trim(sale_customer_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_customer_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_customer_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_seller_id' AS column_name, sale_seller_id AS raw_value FROM mock_sales, ws WHERE sale_seller_id IS NOT NULL AND trim(sale_seller_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_seller_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_seller_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_product_id' AS column_name, sale_product_id AS raw_value FROM mock_sales, ws WHERE sale_product_id IS NOT NULL AND trim(sale_product_id, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_product_id, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_product_id, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_quantity' AS column_name, sale_quantity AS raw_value FROM mock_sales, ws WHERE sale_quantity IS NOT NULL AND trim(sale_quantity, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_quantity, ws.chars), '[+-]?[0-9]+(\.[0-9]*)?') THEN TRY_CAST(regexp_extract(trim(sale_quantity, ws.chars), '^([+-]?[0-9]+)', 1) AS INTEGER) END) IS NULL
UNION ALL
SELECT source_file, id, 'sale_total_price' AS column_name, sale_total_price AS raw_value FROM mock_sales, ws WHERE sale_total_price IS NOT NULL AND trim(sale_total_price, ws.chars) <> '' AND (CASE WHEN regexp_full_match(trim(sale_total_price, ws.chars), '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(sale_total_price, ws.chars) AS DOUBLE) END) IS NULL
