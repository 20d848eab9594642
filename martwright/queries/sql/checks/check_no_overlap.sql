SELECT order_id AS key_value, concat(order_id, ' is in both tables') AS failure_reason
FROM (SELECT order_id FROM silver_sales INTERSECT SELECT @trim(order_id) FROM sales_deliveries)
