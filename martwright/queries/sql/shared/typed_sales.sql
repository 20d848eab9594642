-- Every sales row of the first load (without record_id) and of the deliveries, read as its types.
SELECT record_id, load_ts,
    @key(order_id) AS order_sk, @key(customer_id) AS customer_sk, @key(product_id) AS product_sk,
    @trim(order_id) AS order_id, @trim(product_id) AS product_id, @trim(customer_id) AS customer_id,
    @date(order_date) AS order_date,
    @timestamp(created_at) AS created_at,
    @decimal(order_amount, 18, 2) AS order_amount,
    @integer(order_quantity) AS order_quantity,
    @decimal(discount_applied, 8, 4) AS stated_discount,
    @decimal(shipping_cost, 18, 2) AS stated_shipping,
    @lower(payment_method) AS payment_method, @lower(sales_channel) AS sales_channel
FROM (
    SELECT *, TIMESTAMP '2025-01-06 06:00:00' AS load_ts FROM raw_sales_fact
    UNION ALL BY NAME FROM sales_deliveries
)
