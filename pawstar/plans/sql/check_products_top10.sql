-- Rows of the top-ten-products mart and of its recomputation over sales with a product, found on one side only.
WITH mart AS (WITH per AS (
  SELECT product_id, sum(sale_quantity) AS qty, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev
  FROM fact_sales GROUP BY product_id
)
SELECT per.product_id, p.product_name, CAST(qty AS BIGINT) AS total_quantity, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
ORDER BY total_quantity DESC NULLS LAST, per.product_id ASC NULLS LAST
LIMIT 10), chk AS (WITH per AS (
  SELECT product_id, sum(sale_quantity) AS qty, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev
  FROM fact_sales WHERE product_id IN (SELECT product_id FROM dim_product) GROUP BY product_id
)
SELECT per.product_id, p.product_name, CAST(qty AS BIGINT) AS total_quantity, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_product p ON per.product_id = p.product_id
ORDER BY total_quantity DESC NULLS LAST, per.product_id ASC NULLS LAST
LIMIT 10),
mart_only AS (
  SELECT 'mart_only' AS side, m.* FROM mart m WHERE NOT EXISTS (
    SELECT 1 FROM chk c WHERE c.product_id IS NOT DISTINCT FROM m.product_id AND c.product_name IS NOT DISTINCT FROM m.product_name
      AND c.total_quantity IS NOT DISTINCT FROM m.total_quantity
      AND ((c.total_revenue IS NULL AND m.total_revenue IS NULL)
           OR abs(c.total_revenue - m.total_revenue) <= 1e-9 * greatest(abs(c.total_revenue), abs(m.total_revenue))))
),
check_only AS (
  SELECT 'check_only' AS side, c.* FROM chk c WHERE NOT EXISTS (
    SELECT 1 FROM mart m WHERE c.product_id IS NOT DISTINCT FROM m.product_id AND c.product_name IS NOT DISTINCT FROM m.product_name
      AND c.total_quantity IS NOT DISTINCT FROM m.total_quantity
      AND ((c.total_revenue IS NULL AND m.total_revenue IS NULL)
           OR abs(c.total_revenue - m.total_revenue) <= 1e-9 * greatest(abs(c.total_revenue), abs(m.total_revenue))))
)
SELECT * FROM mart_only UNION ALL SELECT * FROM check_only
