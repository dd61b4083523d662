-- Ten customers with the largest spend.
WITH per AS (
  SELECT customer_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY customer_id
)
SELECT per.customer_id, c.customer_email, CAST(rev AS DOUBLE) AS total_spent
FROM per LEFT JOIN dim_customer c ON per.customer_id = c.customer_id
ORDER BY total_spent DESC NULLS LAST, per.customer_id ASC NULLS LAST
LIMIT 10
