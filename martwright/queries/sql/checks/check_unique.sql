SELECT column_name, repeated_value, count(*) AS n_records
FROM (
    SELECT 'order_id', order_id FROM silver_sales
    UNION ALL SELECT 'customer_email', customer_email FROM silver_customers
) checked(column_name, repeated_value)
GROUP BY ALL
HAVING count(repeated_value) > 1
