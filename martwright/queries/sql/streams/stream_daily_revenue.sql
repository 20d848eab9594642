SELECT * EXCLUDE (priced), @ratio(total_revenue, priced, 18, 2) AS avg_order_value
FROM (
    SELECT order_date, sum(order_amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS total_orders,
        count(order_amount) AS priced
    FROM streamed_sales_versions WHERE record_id IS NOT NULL AND order_date IS NOT NULL GROUP BY ALL
)
