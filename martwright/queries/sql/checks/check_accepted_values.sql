SELECT field AS column_name, word AS rejected_value, count(*) AS n_records
FROM (
    SELECT 'payment_method', payment_method FROM silver_sales
    UNION ALL SELECT 'status', status FROM silver_customers
    UNION ALL SELECT 'category_name', category_name FROM silver_product_category
) checked(field, word)
ANTI JOIN accepted_words USING (field, word)
WHERE word IS NOT NULL
GROUP BY ALL
