-- Ten best-rated sold products.
WITH per AS (SELECT product_id, count(*) AS n, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT per.product_id, p.product_name, p.product_rating AS avg_rating,
         CAST(p.product_reviews AS BIGINT) * n AS total_reviews, CAST(qty AS BIGINT) AS total_quantity
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT * FROM prof ORDER BY avg_rating DESC NULLS LAST, product_id ASC NULLS LAST LIMIT 10
