-- Every row of the stored star that breaks a key, not-NULL, foreign-key or length constraint.
SELECT 'dim_customer' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_customer WHERE customer_id IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'primary_key' AS rule, 'customer_id' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_id AS VARCHAR) AS bad_value FROM dim_customer WHERE customer_id IN (SELECT customer_id FROM dim_customer WHERE customer_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_customer' AS table_name, 'unique' AS rule, 'customer_email' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_email AS VARCHAR) AS bad_value FROM (SELECT *, count(*) OVER (PARTITION BY customer_email) AS n FROM dim_customer WHERE customer_email IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'dim_customer' AS table_name, 'not_null' AS rule, 'customer_email' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_customer WHERE customer_email IS NULL
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_first_name' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_first_name AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_first_name) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_last_name' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_last_name AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_last_name) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_email' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_email AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_email) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_country' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_country AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_country) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_postal_code' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_postal_code AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_postal_code) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_pet_type' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_pet_type AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_pet_type) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_pet_name' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_pet_name AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_pet_name) > 50
UNION ALL
SELECT 'dim_customer' AS table_name, 'too_long' AS rule, 'customer_pet_breed' AS column_name, CAST(customer_id AS BIGINT) AS row_id, CAST(customer_pet_breed AS VARCHAR) AS bad_value FROM dim_customer WHERE length(customer_pet_breed) > 50
UNION ALL
SELECT 'dim_seller' AS table_name, 'primary_key' AS rule, 'seller_id' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_seller WHERE seller_id IS NULL
UNION ALL
SELECT 'dim_seller' AS table_name, 'primary_key' AS rule, 'seller_id' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_id AS VARCHAR) AS bad_value FROM dim_seller WHERE seller_id IN (SELECT seller_id FROM dim_seller WHERE seller_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_seller' AS table_name, 'unique' AS rule, 'seller_email' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_email AS VARCHAR) AS bad_value FROM (SELECT *, count(*) OVER (PARTITION BY seller_email) AS n FROM dim_seller WHERE seller_email IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'dim_seller' AS table_name, 'not_null' AS rule, 'seller_email' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_seller WHERE seller_email IS NULL
UNION ALL
SELECT 'dim_seller' AS table_name, 'too_long' AS rule, 'seller_first_name' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_first_name AS VARCHAR) AS bad_value FROM dim_seller WHERE length(seller_first_name) > 50
UNION ALL
SELECT 'dim_seller' AS table_name, 'too_long' AS rule, 'seller_last_name' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_last_name AS VARCHAR) AS bad_value FROM dim_seller WHERE length(seller_last_name) > 50
UNION ALL
SELECT 'dim_seller' AS table_name, 'too_long' AS rule, 'seller_email' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_email AS VARCHAR) AS bad_value FROM dim_seller WHERE length(seller_email) > 50
UNION ALL
SELECT 'dim_seller' AS table_name, 'too_long' AS rule, 'seller_country' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_country AS VARCHAR) AS bad_value FROM dim_seller WHERE length(seller_country) > 50
UNION ALL
SELECT 'dim_seller' AS table_name, 'too_long' AS rule, 'seller_postal_code' AS column_name, CAST(seller_id AS BIGINT) AS row_id, CAST(seller_postal_code AS VARCHAR) AS bad_value FROM dim_seller WHERE length(seller_postal_code) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_id IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'primary_key' AS rule, 'product_id' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_id AS VARCHAR) AS bad_value FROM dim_product WHERE product_id IN (SELECT product_id FROM dim_product WHERE product_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_product' AS table_name, 'unique' AS rule, 'product_name,product_category,product_release_date,product_brand,product_color,product_size' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_name || '|' || product_category || '|' || strftime(product_release_date, '%Y-%m-%d') || '|' || product_brand || '|' || product_color || '|' || product_size AS VARCHAR) AS bad_value FROM (SELECT *, count(*) OVER (PARTITION BY product_name, product_category, product_release_date, product_brand, product_color, product_size) AS n FROM dim_product WHERE product_name IS NOT NULL AND product_category IS NOT NULL AND product_release_date IS NOT NULL AND product_brand IS NOT NULL AND product_color IS NOT NULL AND product_size IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_name' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_name IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_category' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_category IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_release_date' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_release_date IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_brand' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_brand IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_color' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_color IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'not_null' AS rule, 'product_size' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_product WHERE product_size IS NULL
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_name' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_name AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_name) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_category' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_category AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_category) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_brand' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_brand AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_brand) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_color' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_color AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_color) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_size' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_size AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_size) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'pet_category' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(pet_category AS VARCHAR) AS bad_value FROM dim_product WHERE length(pet_category) > 50
UNION ALL
SELECT 'dim_product' AS table_name, 'too_long' AS rule, 'product_material' AS column_name, CAST(product_id AS BIGINT) AS row_id, CAST(product_material AS VARCHAR) AS bad_value FROM dim_product WHERE length(product_material) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'primary_key' AS rule, 'store_id' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_store WHERE store_id IS NULL
UNION ALL
SELECT 'dim_store' AS table_name, 'primary_key' AS rule, 'store_id' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_id AS VARCHAR) AS bad_value FROM dim_store WHERE store_id IN (SELECT store_id FROM dim_store WHERE store_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_store' AS table_name, 'unique' AS rule, 'store_email,store_phone' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_email || '|' || store_phone AS VARCHAR) AS bad_value FROM (SELECT *, count(*) OVER (PARTITION BY store_email, store_phone) AS n FROM dim_store WHERE store_email IS NOT NULL AND store_phone IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_name' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_name AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_name) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_location' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_location AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_location) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_city' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_city AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_city) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_state' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_state AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_state) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_country' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_country AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_country) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_phone' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_phone AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_phone) > 50
UNION ALL
SELECT 'dim_store' AS table_name, 'too_long' AS rule, 'store_email' AS column_name, CAST(store_id AS BIGINT) AS row_id, CAST(store_email AS VARCHAR) AS bad_value FROM dim_store WHERE length(store_email) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'primary_key' AS rule, 'supplier_id' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_supplier WHERE supplier_id IS NULL
UNION ALL
SELECT 'dim_supplier' AS table_name, 'primary_key' AS rule, 'supplier_id' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_id AS VARCHAR) AS bad_value FROM dim_supplier WHERE supplier_id IN (SELECT supplier_id FROM dim_supplier WHERE supplier_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'dim_supplier' AS table_name, 'unique' AS rule, 'supplier_email' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_email AS VARCHAR) AS bad_value FROM (SELECT *, count(*) OVER (PARTITION BY supplier_email) AS n FROM dim_supplier WHERE supplier_email IS NOT NULL) WHERE n > 1
UNION ALL
SELECT 'dim_supplier' AS table_name, 'not_null' AS rule, 'supplier_email' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM dim_supplier WHERE supplier_email IS NULL
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_name' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_name AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_name) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_contact' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_contact AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_contact) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_email' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_email AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_email) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_phone' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_phone AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_phone) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_address' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_address AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_address) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_city' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_city AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_city) > 50
UNION ALL
SELECT 'dim_supplier' AS table_name, 'too_long' AS rule, 'supplier_country' AS column_name, CAST(supplier_id AS BIGINT) AS row_id, CAST(supplier_country AS VARCHAR) AS bad_value FROM dim_supplier WHERE length(supplier_country) > 50
UNION ALL
SELECT 'fact_sales' AS table_name, 'primary_key' AS rule, 'sale_id' AS column_name, CAST(sale_id AS BIGINT) AS row_id, CAST(NULL AS VARCHAR) AS bad_value FROM fact_sales WHERE sale_id IS NULL
UNION ALL
SELECT 'fact_sales' AS table_name, 'primary_key' AS rule, 'sale_id' AS column_name, CAST(sale_id AS BIGINT) AS row_id, CAST(sale_id AS VARCHAR) AS bad_value FROM fact_sales WHERE sale_id IN (SELECT sale_id FROM fact_sales WHERE sale_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1)
UNION ALL
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, 'customer_id' AS column_name, CAST(f.sale_id AS BIGINT) AS row_id, CAST(f.customer_id AS VARCHAR) AS bad_value FROM fact_sales f WHERE f.customer_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_customer d WHERE d.customer_id = f.customer_id)
UNION ALL
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, 'seller_id' AS column_name, CAST(f.sale_id AS BIGINT) AS row_id, CAST(f.seller_id AS VARCHAR) AS bad_value FROM fact_sales f WHERE f.seller_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_seller d WHERE d.seller_id = f.seller_id)
UNION ALL
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, 'product_id' AS column_name, CAST(f.sale_id AS BIGINT) AS row_id, CAST(f.product_id AS VARCHAR) AS bad_value FROM fact_sales f WHERE f.product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_product d WHERE d.product_id = f.product_id)
UNION ALL
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, 'store_id' AS column_name, CAST(f.sale_id AS BIGINT) AS row_id, CAST(f.store_id AS VARCHAR) AS bad_value FROM fact_sales f WHERE f.store_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_store d WHERE d.store_id = f.store_id)
UNION ALL
SELECT 'fact_sales' AS table_name, 'foreign_key' AS rule, 'supplier_id' AS column_name, CAST(f.sale_id AS BIGINT) AS row_id, CAST(f.supplier_id AS VARCHAR) AS bad_value FROM fact_sales f WHERE f.supplier_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM dim_supplier d WHERE d.supplier_id = f.supplier_id)
