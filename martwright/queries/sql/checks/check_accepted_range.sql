SELECT 'shipping_cost' AS column_name, order_id AS record_key, shipping_cost AS actual_value
FROM silver_sales WHERE shipping_cost < 0
UNION ALL
SELECT 'margin_percent', product_id, margin_percent
FROM silver_product_category WHERE margin_percent NOT BETWEEN 0 AND 100
