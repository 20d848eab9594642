SELECT * EXCLUDE (overall), @ratio(100 * revenue, overall, 28, 2) AS pct_of_category
FROM (
    SELECT order_month, category_name,
        (row_number() OVER (peers ORDER BY revenue DESC, product_id))::INT AS revenue_rank,
        product_id, revenue, total_orders, sum(revenue) OVER peers AS overall
    FROM (
        SELECT order_month, category_name, product_id, sum(order_amount)::DECIMAL(28, 2) AS revenue,
            count(DISTINCT order_sk) AS total_orders
        FROM sales_enriched
        WHERE order_date IS NOT NULL AND product_id IS NOT NULL AND order_amount IS NOT NULL
        GROUP BY ALL
    )
    WINDOW peers AS (PARTITION BY order_month, category_name)
)
WHERE revenue_rank <= 10
