SELECT order_date FROM silver_sales WHERE order_date > DATE '2025-01-06'
