-- Ten products with the largest quantity sold (facts left-joined to products).
WITH per AS (
  SELECT product_id, sum(sale_quantity) AS qty, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev
  FROM fact_sales GROUP BY product_id
)
SELECT per.product_id, p.product_name, CAST(qty AS BIGINT) AS total_quantity, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
ORDER BY total_quantity DESC NULLS LAST, per.product_id ASC NULLS LAST
LIMIT 10
