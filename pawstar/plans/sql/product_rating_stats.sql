-- Average rating and summed reviews per stored product.
SELECT product_id, product_name, avg(product_rating) AS avg_rating, CAST(sum(product_reviews) AS BIGINT) AS total_reviews
FROM dim_product GROUP BY product_id, product_name
