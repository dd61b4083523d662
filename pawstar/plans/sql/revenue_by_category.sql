-- Revenue per product category; facts without a product form the NULL category.
SELECT p.product_category, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_product p ON f.product_id = p.product_id
GROUP BY p.product_category
