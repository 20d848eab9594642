SELECT order_sk, customer_sk, product_sk, order_id, s.customer_id, s.product_id,
    customer_name, customer_email, status AS customer_status, is_active AS customer_is_active,
    coalesce(product_name, 'Unknown Product') AS product_name,
    coalesce(category_id, 'UNKNOWN') AS category_id,
    coalesce(category_name, 'Unknown') AS category_name,
    coalesce(subcategory, 'Unknown') AS subcategory,
    brand, cost_price, retail_price, gross_margin_amount, margin_percent,
    is_discontinued, is_below_reorder_point,
    s.* EXCLUDE (order_sk, customer_sk, product_sk, order_id, customer_id, product_id,
        discount_was_null, shipping_was_null, payment_method,
        is_zero_quantity, is_high_discount, is_high_shipping, load_ts),
    discount_was_null, shipping_was_null, payment_method,
    is_zero_quantity, is_high_discount, is_high_shipping,
    if(is_high_discount, true, is_high_shipping) AS is_flagged_for_review, s.load_ts
FROM silver_sales s
LEFT JOIN silver_customers USING (customer_sk)
LEFT JOIN silver_products USING (product_sk)
LEFT JOIN silver_product_category USING (product_sk)
