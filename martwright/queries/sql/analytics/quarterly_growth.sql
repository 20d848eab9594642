SELECT *,
    @ratio(100 * quarterly_revenue - 100 * previous_revenue, previous_revenue, 28, 2) AS qoq_growth_pct
FROM (
    SELECT category_name, order_quarter, sum(order_amount)::DECIMAL(28, 2) AS quarterly_revenue,
        lag(quarterly_revenue) OVER (PARTITION BY category_name ORDER BY order_quarter)
            AS previous_revenue
    FROM sales_enriched WHERE order_date IS NOT NULL
    GROUP BY category_name, order_quarter
)
