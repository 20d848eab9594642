SELECT customer_id, min(order_date) AS first_order_date,
    min(order_date) FILTER (running >= 500) AS medium_date,
    min(order_date) FILTER (running >= 1000) AS high_date,
    sum(order_amount)::DECIMAL(28, 2) AS total_spend
FROM (
    SELECT *, sum(order_amount) OVER (PARTITION BY customer_id ORDER BY order_date) AS running
    FROM silver_sales
    WHERE customer_id IS NOT NULL AND order_date IS NOT NULL AND order_amount IS NOT NULL
)
GROUP BY customer_id
