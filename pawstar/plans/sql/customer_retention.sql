-- Per starting month and later month: customers who buy again and what they spend.
WITH sales AS (
  SELECT customer_id, CAST(date_trunc('month', sale_date) AS DATE) AS m, sale_total_price AS price
  FROM fact_sales WHERE customer_id IS NOT NULL AND sale_date IS NOT NULL
), cohorts AS (SELECT customer_id, min(m) AS cohort_month FROM sales GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS n FROM cohorts GROUP BY cohort_month)
SELECT c.cohort_month, CAST(date_diff('month', c.cohort_month, s.m) AS INTEGER) AS months_since, z.n AS cohort_size,
  count(DISTINCT s.customer_id) AS active_customers, count(DISTINCT s.customer_id) / z.n AS retention, sum(s.price) AS revenue
FROM sales s JOIN cohorts c USING (customer_id) JOIN sizes z ON z.cohort_month = c.cohort_month
GROUP BY c.cohort_month, s.m, z.n
