-- Ten sellers with the largest revenue, with their number of sales.
WITH per AS (
  SELECT seller_id, count(*) AS n, sum(CAST(sale_total_price AS DECIMAL(38,10))) AS rev FROM fact_sales GROUP BY seller_id
)
SELECT per.seller_id, s.seller_email, CAST(n AS BIGINT) AS sales_count, CAST(rev AS DOUBLE) AS total_revenue
FROM per LEFT JOIN dim_seller s ON per.seller_id = s.seller_id
ORDER BY total_revenue DESC NULLS LAST, per.seller_id ASC NULLS LAST
LIMIT 10
