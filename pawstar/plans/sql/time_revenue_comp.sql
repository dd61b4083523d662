-- Monthly revenue with the previous month with sales in the same year and the growth.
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
