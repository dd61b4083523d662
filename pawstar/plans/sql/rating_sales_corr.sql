-- Pearson correlation of product rating and quantity sold across product groups (NULL as 0).
WITH per AS (SELECT product_id, sum(sale_quantity) AS qty FROM fact_sales GROUP BY product_id),
prof AS (
  SELECT coalesce(p.product_rating, 0) AS x, CAST(coalesce(qty, 0) AS DOUBLE) AS y
  FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
)
SELECT covar_pop(x, y) / NULLIF(stddev_pop(x) * stddev_pop(y), 0) AS rating_sales_correlation FROM prof
