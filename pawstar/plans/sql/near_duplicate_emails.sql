-- E-mail keys that differ only by case or surrounding white space.
WITH ws AS (SELECT (chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(32) || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS chars),
seen AS (SELECT 'customer_email' AS email_column, customer_email AS spelling FROM mock_sales
UNION ALL
SELECT 'seller_email' AS email_column, seller_email AS spelling FROM mock_sales
UNION ALL
SELECT 'store_email' AS email_column, store_email AS spelling FROM mock_sales
UNION ALL
SELECT 'supplier_email' AS email_column, supplier_email AS spelling FROM mock_sales),
norm AS (SELECT email_column, spelling, lower(trim(spelling, ws.chars)) AS normalized_email FROM seen, ws
         WHERE spelling IS NOT NULL AND trim(spelling, ws.chars) <> ''),
per AS (SELECT email_column, normalized_email, spelling, count(*) AS n FROM norm GROUP BY ALL)
SELECT email_column, normalized_email, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS raw_rows
FROM per GROUP BY email_column, normalized_email HAVING count(*) > 1
