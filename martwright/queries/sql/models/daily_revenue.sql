SELECT * EXCLUDE (priced, load_ts), @ratio(total_revenue, priced, 18, 2) AS avg_order_value, load_ts
FROM (
    SELECT order_date, sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
        count(DISTINCT order_sk) AS total_orders, count(order_amount) AS priced, load_ts
    FROM sales_enriched WHERE order_year = 2024 GROUP BY ALL
)
