SELECT order_id, product_id, customer_id, order_date, order_amount, order_quantity, payment_method,
    discount_applied, shipping_cost, created_at, count(*) OVER (PARTITION BY order_id) AS version_count
FROM silver_sales
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY created_at DESC, order_amount DESC, order_date DESC, order_quantity DESC,
        discount_applied DESC, shipping_cost DESC, payment_method DESC, customer_id DESC,
        product_id DESC
) = 1
