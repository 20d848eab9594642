SELECT column_name, key_value, count(*) AS affected_rows,
    sum(amount)::DECIMAL(28, 2) AS affected_revenue
FROM (
    SELECT 'customer_id', customer_id, order_amount FROM silver_sales
    WHERE customer_sk NOT IN (SELECT customer_sk FROM silver_customers)
        AND customer_id IN (SELECT customer_id FROM silver_customers)
    UNION ALL
    SELECT 'product_id', product_id, order_amount FROM silver_sales
    WHERE product_sk NOT IN (SELECT product_sk FROM silver_products)
        AND product_id IN (SELECT product_id FROM silver_products)
) mismatches(column_name, key_value, amount)
GROUP BY ALL
