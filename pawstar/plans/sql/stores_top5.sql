-- Five stores with the largest revenue.
WITH per AS (
  SELECT store_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY store_id
)
SELECT per.store_id, s.store_name, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_store s ON per.store_id = s.store_id
ORDER BY total_revenue DESC NULLS LAST, per.store_id ASC NULLS LAST
LIMIT 5
