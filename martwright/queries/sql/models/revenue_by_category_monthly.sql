SELECT * EXCLUDE (priced, load_ts), @ratio(total_revenue, priced, 18, 2) AS avg_order_value, load_ts
FROM (
    SELECT order_month, category_name, sum(order_amount)::DECIMAL(28, 2) AS total_revenue,
        count(DISTINCT order_sk) AS total_orders,
        TRY_CAST(sum(order_quantity) AS BIGINT) AS total_units_sold,
        count(order_amount) AS priced, load_ts
    FROM sales_enriched GROUP BY ALL
)
