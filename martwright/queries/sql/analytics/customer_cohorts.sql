WITH purchases AS (
    SELECT *, min(order_month) OVER (PARTITION BY customer_id) AS cohort_month
    FROM silver_sales WHERE customer_id IS NOT NULL AND order_month IS NOT NULL
), cells AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_month)::INT AS months_since,
        count(DISTINCT customer_id) AS active_customers, sum(order_amount)::DECIMAL(28, 2) AS revenue
    FROM purchases GROUP BY ALL
)
SELECT cells.*, @ratio(100 * active_customers, members, 8, 2) AS retention_pct
FROM cells
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS members FROM purchases GROUP BY ALL)
    USING (cohort_month)
