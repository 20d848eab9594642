SELECT order_sk, customer_sk, product_sk, order_id, product_id, customer_id, order_date,
    date_trunc('month', order_date)::DATE AS order_month,
    date_trunc('quarter', order_date)::DATE AS order_quarter,
    year(order_date)::INT AS order_year, month(order_date)::INT AS order_month_num,
    quarter(order_date)::INT AS order_quarter_num, dayofweek(order_date)::INT AS order_day_of_week,
    dayofyear(order_date)::INT AS order_day_of_year,
    created_at, order_amount, order_quantity,
    coalesce(stated_discount, 0)::DECIMAL(8, 4) AS discount_applied,
    coalesce(stated_shipping, 0)::DECIMAL(18, 2) AS shipping_cost,
    stated_discount IS NULL AS discount_was_null, stated_shipping IS NULL AS shipping_was_null,
    payment_method,
    (order_amount::DECIMAL(28, 2) * (1 - discount_applied))::DECIMAL(28, 2) AS net_order_amount,
    (order_amount::DECIMAL(28, 2) * discount_applied)::DECIMAL(28, 2) AS discount_amount,
    @ratio(order_amount, order_quantity, 22, 6) AS unit_price,
    order_quantity IS NULL OR order_quantity = 0 AS is_zero_quantity,
    discount_applied > 0.30 AS is_high_discount,
    shipping_cost::DECIMAL(28, 2) * 10 > order_amount AS is_high_shipping,
    load_ts, record_id, sales_channel
FROM typed_sales
WHERE order_id IS NOT NULL
