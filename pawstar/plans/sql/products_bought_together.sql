WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM fact_sales WHERE customer_id IS NOT NULL AND product_id IS NOT NULL
), pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS common_customers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
  GROUP BY ALL HAVING count(*) >= 2
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY common_customers DESC, companion_id) AS position FROM pairs
)
SELECT r.product_id, r.companion_id, CAST(r.position AS INTEGER) AS position, r.common_customers,
  r.common_customers / (SELECT count(*) FROM bought b WHERE b.product_id = r.product_id) AS share
FROM ranked r WHERE r.position <= 5
