SELECT column_name, blank_value, count(*) AS affected_rows,
    concat(column_name, ' has no real value in ', count(*), ' rows') AS failure_reason
FROM (
    SELECT 'payment_method', payment_method FROM silver_sales
    UNION ALL SELECT 'category_name', category_name FROM sales_enriched
) checked(column_name, blank_value)
WHERE blank_value IS NULL OR @trim(blank_value) = '' OR blank_value IN (FROM placeholder_words)
    OR (column_name = 'payment_method' AND blank_value = 'n/a')
GROUP BY column_name, blank_value
