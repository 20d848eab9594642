WITH earlier AS (
    SELECT customer_id, coalesce(sum(order_amount), 0) AS old_spend
    FROM (SELECT DISTINCT customer_id FROM silver_customers)
    LEFT JOIN silver_sales USING (customer_id) GROUP BY ALL
), later AS (
    SELECT customer_id, coalesce(sum(order_amount), 0) AS new_spend
    FROM (SELECT DISTINCT customer_id FROM merge_customers)
    LEFT JOIN merge_sales USING (customer_id) GROUP BY ALL
)
SELECT if(old_spend IS NULL, 'New', @tier(old_spend)) AS tier_before, @tier(new_spend) AS tier_after,
    count(*) AS customer_count,
    sum(new_spend - coalesce(old_spend, 0))::DECIMAL(28, 2) AS spend_change
FROM later LEFT JOIN earlier USING (customer_id)
GROUP BY ALL
