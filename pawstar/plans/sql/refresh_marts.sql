-- Rows written to each of the twenty marts.
SELECT 'products_top10' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT product_id, sum(sale_quantity) AS qty, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev
  FROM fact_sales GROUP BY product_id
)
SELECT per.product_id, p.product_name, CAST(qty AS BIGINT) AS total_quantity, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
ORDER BY total_quantity DESC NULLS LAST, per.product_id ASC NULLS LAST
LIMIT 10
)
UNION ALL
SELECT 'revenue_by_category' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT p.product_category, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category
)
UNION ALL
SELECT 'product_rating_stats' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT product_id, product_name, avg(product_rating) AS avg_rating, CAST(sum(product_reviews) AS BIGINT) AS total_reviews
FROM dim_product GROUP BY product_id, product_name
)
UNION ALL
SELECT 'customers_top10' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT customer_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY customer_id
)
SELECT per.customer_id, c.customer_email, CAST(rev AS DOUBLE) AS total_spent
FROM per LEFT JOIN dim_customer c ON per.customer_id = c.customer_id
ORDER BY total_spent DESC NULLS LAST, per.customer_id ASC NULLS LAST
LIMIT 10
)
UNION ALL
SELECT 'customers_by_country' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT c.customer_country, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_country
)
UNION ALL
SELECT 'customer_avg_check' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT customer_id, CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_spent, count(*) AS n
  FROM fact_sales GROUP BY customer_id
)
SELECT per.customer_id, c.customer_email, total_spent, CAST(n AS BIGINT) AS orders_count, total_spent / n AS avg_check
FROM per LEFT JOIN dim_customer c ON per.customer_id = c.customer_id
)
UNION ALL
SELECT 'time_monthly' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY 1, 2
)
UNION ALL
SELECT 'time_yearly' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT CAST(year(sale_date) AS INTEGER) AS year,
       CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY 1
)
UNION ALL
SELECT 'time_revenue_comp' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH m AS (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
         CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
         CAST(sum(sale_quantity) AS BIGINT) AS total_quantity
  FROM fact_sales GROUP BY 1, 2
), l AS (
  SELECT *, lag(total_revenue) OVER (PARTITION BY year ORDER BY month) AS prev_revenue FROM m
)
SELECT year, month, total_revenue, total_quantity, prev_revenue,
       (total_revenue - prev_revenue) / NULLIF(prev_revenue, 0) AS mom_growth
FROM l
)
UNION ALL
SELECT 'time_avg_order' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH s AS (
  SELECT sale_date, sale_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS v
  FROM fact_sales WHERE sale_total_price IS NOT NULL GROUP BY sale_date, sale_id
), y AS (
  SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month FROM fact_sales
)
SELECT y.year, y.month, CAST(a.s AS DOUBLE) / a.n AS avg_order_value
FROM y LEFT JOIN (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, sum(v) AS s, count(*) AS n
  FROM s GROUP BY 1, 2
) a ON y.year IS NOT DISTINCT FROM a.year AND y.month IS NOT DISTINCT FROM a.month
)
UNION ALL
SELECT 'stores_top5' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT store_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY store_id
)
SELECT per.store_id, s.store_name, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_store s ON per.store_id = s.store_id
ORDER BY total_revenue DESC NULLS LAST, per.store_id ASC NULLS LAST
LIMIT 5
)
UNION ALL
SELECT 'stores_geo' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT s.store_country, s.store_city, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_country, s.store_city
)
UNION ALL
SELECT 'stores_avg_check' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT store_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev, count(sale_total_price) AS n
  FROM fact_sales GROUP BY store_id
)
SELECT per.store_id, s.store_name, CAST(rev AS DOUBLE) / NULLIF(n, 0) AS avg_check
FROM per LEFT JOIN dim_store s ON per.store_id = s.store_id
)
UNION ALL
SELECT 'suppliers_top5' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (
  SELECT supplier_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY supplier_id
)
SELECT per.supplier_id, s.supplier_name, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_supplier s ON per.supplier_id = s.supplier_id
ORDER BY total_revenue DESC NULLS LAST, per.supplier_id ASC NULLS LAST
LIMIT 5
)
UNION ALL
SELECT 'suppliers_avg_price' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH u AS (
  SELECT supplier_id,
         CASE WHEN sale_quantity > 0 AND sale_total_price IS NOT NULL THEN sale_total_price / sale_quantity END AS unit
  FROM fact_sales
), per AS (
  SELECT supplier_id, sum(CAST(unit AS DECIMAL(38,10))) AS s, count(unit) AS n FROM u GROUP BY supplier_id
)
SELECT per.supplier_id, sp.supplier_name, CAST(s AS DOUBLE) / NULLIF(n, 0) AS avg_unit_price
FROM per LEFT JOIN dim_supplier sp ON per.supplier_id = sp.supplier_id
)
UNION ALL
SELECT 'suppliers_by_country' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
SELECT s.supplier_country, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_id = s.supplier_id
GROUP BY s.supplier_country
)
UNION ALL
SELECT 'products_best' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (SELECT product_id, count(*) AS n, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT per.product_id, p.product_name, p.product_rating AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * n AS total_reviews, CAST(qty AS BIGINT) AS total_quantity
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT * FROM prof ORDER BY avg_rating DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10
)
UNION ALL
SELECT 'products_worst' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (SELECT product_id, count(*) AS n, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT per.product_id, p.product_name, p.product_rating AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * n AS total_reviews, CAST(qty AS BIGINT) AS total_quantity
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT * FROM prof ORDER BY avg_rating ASC NULLS FIRST, product_id ASC NULLS LAST LIMIT 10
)
UNION ALL
SELECT 'products_most_reviewed' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (SELECT product_id, count(*) AS n, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT per.product_id, p.product_name, p.product_rating AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * n AS total_reviews, CAST(qty AS BIGINT) AS total_quantity
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT * FROM prof ORDER BY total_reviews DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 20
)
UNION ALL
SELECT 'rating_sales_corr' AS mart_name, CAST(count(*) AS BIGINT) AS row_count FROM (
WITH per AS (SELECT product_id, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT coalesce(p.product_rating, 0) AS x, CAST(coalesce(qty, 0) AS DOUBLE) AS y
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT covar_pop(x, y) / NULLIF(stddev_pop(x) * stddev_pop(y), 0) AS rating_sales_correlation FROM prof
)
