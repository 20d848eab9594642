SELECT customer_name, customer_id, @tier(spend) AS customer_tier,
    coalesce(bought, 0) AS total_orders,
    coalesce(spend, 0)::DECIMAL(28, 2) AS total_purchase_amount, load_ts
FROM silver_customers
LEFT JOIN (
    SELECT customer_id, count(DISTINCT order_sk) AS bought, sum(order_amount) AS spend
    FROM sales_enriched GROUP BY ALL
) USING (customer_id)
