-- Stored product rows whose rating or reviews differ from the per-id grouped values.
WITH g AS (
  SELECT product_id, avg(product_rating) AS grouped_rating, CAST(sum(product_reviews) AS BIGINT) AS grouped_reviews
  FROM dim_product GROUP BY product_id
)
SELECT p.product_id, p.product_name, g.grouped_rating, p.product_rating AS stored_rating,
       g.grouped_reviews, p.product_reviews AS stored_reviews
FROM dim_product p JOIN g ON p.product_id = g.product_id
WHERE g.grouped_rating IS DISTINCT FROM p.product_rating OR g.grouped_reviews IS DISTINCT FROM p.product_reviews
