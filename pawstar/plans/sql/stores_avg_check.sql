-- Average sale value per store over sales with a price.
WITH per AS (
  SELECT store_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev, count(sale_total_price) AS n
  FROM fact_sales GROUP BY store_id
)
SELECT per.store_id, s.store_name, CAST(rev AS DOUBLE) / NULLIF(n, 0) AS avg_check
FROM per LEFT JOIN dim_store s ON per.store_id = s.store_id
