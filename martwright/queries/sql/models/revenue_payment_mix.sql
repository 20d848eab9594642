SELECT * EXCLUDE (all_orders, all_revenue, load_ts),
    @ratio(100 * orders_by_method, all_orders, 8, 2) AS pct_orders_by_payment,
    @ratio(100 * revenue_by_method, all_revenue, 28, 2) AS pct_revenue_by_payment, load_ts
FROM (
    SELECT *, sum(orders_by_method) OVER methods AS all_orders,
        sum(revenue_by_method) OVER methods AS all_revenue
    FROM (
        SELECT order_month, category_name, payment_method,
            count(DISTINCT order_sk) AS orders_by_method,
            sum(order_amount)::DECIMAL(28, 2) AS revenue_by_method,
            count(DISTINCT order_sk) FILTER (order_quantity = 0) AS zero_quantity_orders, load_ts
        FROM sales_enriched WHERE order_date IS NOT NULL GROUP BY ALL
    )
    WINDOW methods AS (PARTITION BY order_month, category_name)
)
