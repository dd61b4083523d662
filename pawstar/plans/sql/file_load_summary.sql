-- Per raw file: rows, repeated lines, sale-date usability and range, missing customer keys.
WITH ws AS (SELECT 1 AS one),
whole AS (SELECT *, count(*) AS n FROM mock_sales GROUP BY ALL),
flagged AS (
  SELECT source_file, n, CASE WHEN regexp_full_match(sale_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') THEN CAST(TRY_STRPTIME(sale_date, '%m/%d/%Y') AS DATE) END AS d, sale_date IS NOT NULL AS has_date,
         customer_email IS NULL AS no_customer
  FROM whole
)
SELECT source_file,
       CAST(sum(n) AS BIGINT) AS raw_rows,
       CAST(sum(n) - count(*) AS BIGINT) AS repeated_rows,
       CAST(sum(CASE WHEN d IS NOT NULL THEN n ELSE 0 END) AS BIGINT) AS usable_dates,
       CAST(sum(CASE WHEN has_date AND d IS NULL THEN n ELSE 0 END) AS BIGINT) AS bad_dates,
       CAST(sum(CASE WHEN no_customer THEN n ELSE 0 END) AS BIGINT) AS null_customer_keys,
       min(d) AS first_sale_date, max(d) AS last_sale_date
FROM flagged GROUP BY source_file
