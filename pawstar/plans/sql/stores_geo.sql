-- Revenue per store country and city.
SELECT s.store_country, s.store_city, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_store s ON f.store_id = s.store_id
GROUP BY s.store_country, s.store_city
