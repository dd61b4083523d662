-- Revenue per supplier country.
SELECT s.supplier_country, CAST(sum(CAST(f.sale_total_price AS DECIMAL(38,10))) AS DOUBLE) AS total_revenue
FROM fact_sales f LEFT JOIN dim_supplier s ON f.supplier_id = s.supplier_id
GROUP BY s.supplier_country
