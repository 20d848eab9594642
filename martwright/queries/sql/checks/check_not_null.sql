FROM silver_sales WHERE order_quantity IS NULL
