SELECT *, concat_ws(',',
    if(order_id IS NOT NULL, NULL, 'order_id'),
    if(product_id IS NOT NULL, NULL, 'product_id'),
    if(customer_id IS NOT NULL, NULL, 'customer_id'),
    if(@date(order_date) <= DATE '2025-01-06', NULL, 'order_date'),
    if(@decimal(order_amount, 18, 2) > 0, NULL, 'order_amount'),
    if(@integer(order_quantity) IS NOT NULL, NULL, 'order_quantity'),
    if(@lower(payment_method) IN ('credit_card', 'debit_card', 'paypal', 'bank_transfer'),
        NULL, 'payment_method'),
    if(@decimal(discount_applied, 8, 4) NOT BETWEEN 0 AND 1, 'discount_applied', NULL),
    if(@decimal(shipping_cost, 18, 2) < 0, 'shipping_cost', NULL)
) AS failed_columns
FROM raw_sales_fact
WHERE failed_columns <> ''
