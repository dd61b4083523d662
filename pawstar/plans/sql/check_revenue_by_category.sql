-- Categories whose mart revenue differs from revenue recomputed over sales with a product.
WITH mart AS (SELECT p.product_category, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category),
chk AS (
  SELECT p.product_category, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS check_revenue,
         CAST(sum(f.sale_quantity) AS BIGINT) AS check_quantity
  FROM fact_sales f JOIN dim_product p ON f.product_id = p.product_id GROUP BY p.product_category
),
both_sides AS (
  SELECT coalesce(m.product_category, c.product_category) AS product_category, m.total_revenue AS mart_revenue,
         c.check_revenue, c.check_quantity, m_seen AS in_mart,
         c_seen AS in_check
  FROM (SELECT *, true AS m_seen FROM mart) m
  FULL JOIN (SELECT *, true AS c_seen FROM chk) c ON m.product_category IS NOT DISTINCT FROM c.product_category
)
SELECT product_category, mart_revenue, check_revenue, check_quantity FROM both_sides
WHERE in_mart IS NULL OR in_check IS NULL
   OR (mart_revenue IS NULL) <> (check_revenue IS NULL)
   OR abs(mart_revenue - check_revenue) > 1e-6 * greatest(abs(mart_revenue), abs(check_revenue))
