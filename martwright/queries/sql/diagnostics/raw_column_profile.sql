WITH declared(table_name, column_name) AS (
    SELECT 'raw_sales_fact', column_name FROM (DESCRIBE raw_sales_fact)
    UNION ALL SELECT 'raw_customers', column_name FROM (DESCRIBE raw_customers)
    UNION ALL SELECT 'raw_products', column_name FROM (DESCRIBE raw_products)
    UNION ALL SELECT 'raw_product_category', column_name FROM (DESCRIBE raw_product_category)
)
SELECT table_name, column_name, coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (@trim(text) = ''), 0)::BIGINT AS blank_rows,
    count(text) AS distinct_values, max(length(text))::INT AS max_length,
    first(text ORDER BY n DESC, text) FILTER (text IS NOT NULL) AS top_value,
    coalesce(max(n) FILTER (text IS NOT NULL), 0) AS top_rows
FROM declared LEFT JOIN raw_value_counts USING (table_name, column_name)
GROUP BY table_name, column_name
