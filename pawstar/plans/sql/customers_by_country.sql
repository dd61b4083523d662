-- Number of sales and revenue per customer country.
SELECT c.customer_country, CAST(count(*) AS BIGINT) AS orders_count,
       CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_customer c ON f.customer_id = c.customer_id
GROUP BY c.customer_country
