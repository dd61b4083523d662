-- Average sale value per calendar month over sales with a price.
WITH s AS (
  SELECT sale_date, sale_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS v
  FROM fact_sales WHERE sale_total_price IS NOT NULL GROUP BY sale_date, sale_id
), y AS (
  SELECT DISTINCT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month FROM fact_sales
)
SELECT y.year, y.month, CAST(a.s AS DOUBLE) / a.n AS avg_order_value
FROM y LEFT JOIN (
  SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month, sum(v) AS s, count(*) AS n
  FROM s GROUP BY 1, 2
) a ON y.year IS NOT DISTINCT FROM a.year AND y.month IS NOT DISTINCT FROM a.month
