-- Five suppliers whose products brought the most revenue.
WITH per AS (
  SELECT supplier_id, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY supplier_id
)
SELECT per.supplier_id, s.supplier_name, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_supplier s ON per.supplier_id = s.supplier_id
ORDER BY total_revenue DESC NULLS LAST, per.supplier_id ASC NULLS LAST
LIMIT 5
