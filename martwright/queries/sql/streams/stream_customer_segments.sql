WITH accounts AS (
    FROM customer_versions
    QUALIFY rank() OVER (
        PARTITION BY customer_sk ORDER BY record_id IS NULL, load_ts DESC, record_id DESC) = 1
)
SELECT customer_id, is_active, count(DISTINCT order_sk) AS total_orders,
    coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS total_purchase_amount,
    @tier(total_purchase_amount) AS customer_tier
FROM (SELECT customer_id, coalesce(bool_or(is_active), false) AS is_active FROM accounts GROUP BY 1)
LEFT JOIN streamed_sales_versions USING (customer_id)
GROUP BY customer_id, is_active
