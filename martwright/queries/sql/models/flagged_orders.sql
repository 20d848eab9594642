SELECT order_id, order_date, order_amount, order_quantity, discount_applied, shipping_cost,
    payment_method, customer_name, product_name, category_name, load_ts
FROM sales_enriched
WHERE is_flagged_for_review
