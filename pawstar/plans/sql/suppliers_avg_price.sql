-- Unweighted average of price per unit over priced sales with a positive quantity.
WITH u AS (
  SELECT supplier_id,
         CASE WHEN sale_quantity > 0 AND sale_total_price IS NOT NULL THEN sale_total_price / sale_quantity END AS unit
  FROM fact_sales
), per AS (
  SELECT supplier_id, sum(CAST(unit AS DECIMAL(38,10))) AS s, count(unit) AS n FROM u GROUP BY supplier_id
)
SELECT per.supplier_id, sp.supplier_name, CAST(s AS DOUBLE) / NULLIF(n, 0) AS avg_unit_price
FROM per LEFT JOIN dim_supplier sp ON per.supplier_id = sp.supplier_id
