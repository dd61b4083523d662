-- Revenue and quantity per calendar month.
SELECT CAST(year(sale_date) AS INTEGER) AS year, CAST(month(sale_date) AS INTEGER) AS month,
       CAST(sum(CAST(sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue,
       CAST(sum(sale_quantity) AS BIGINT) AS total_quantity
FROM fact_sales GROUP BY 1, 2
