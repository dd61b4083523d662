-- Spend, sale count and average sale value per customer with sales.
WITH per AS (
  SELECT customer_id, CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_spent, count(*) AS n
  FROM fact_sales GROUP BY customer_id
)
SELECT per.customer_id, c.customer_email, total_spent, CAST(n AS BIGINT) AS orders_count, total_spent / n AS avg_check
FROM per LEFT JOIN dim_customer c ON per.customer_id = c.customer_id
