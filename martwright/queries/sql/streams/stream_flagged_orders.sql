SELECT record_id, s.load_ts, order_id, order_date, order_amount, order_quantity, discount_applied,
    shipping_cost, payment_method, customer_name,
    coalesce(product_name, 'Unknown Product') AS product_name,
    coalesce(category_name, 'Unknown') AS category_name
FROM sales_versions s
LEFT JOIN silver_customers USING (customer_sk)
LEFT JOIN silver_products USING (product_sk)
LEFT JOIN silver_product_category USING (product_sk)
WHERE record_id IS NOT NULL AND (is_high_discount OR is_high_shipping)
