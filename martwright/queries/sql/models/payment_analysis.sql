SELECT payment_method, total_revenue, @ratio(total_revenue, priced, 18, 2) AS avg_order_value,
    total_orders, @ratio(100 * total_revenue, all_revenue, 28, 2) AS pct_of_total_revenue,
    @ratio(100 * total_orders, all_orders, 8, 2) AS pct_of_total_orders, load_ts
FROM (
    SELECT payment_method, load_ts, sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
        count(order_amount) AS priced, count(DISTINCT order_sk) AS total_orders,
        (SELECT sum(order_amount) FROM sales_enriched) AS all_revenue,
        (SELECT count(DISTINCT order_sk) FROM sales_enriched) AS all_orders
    FROM sales_enriched GROUP BY payment_method, load_ts
)
