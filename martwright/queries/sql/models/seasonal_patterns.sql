WITH months AS (
    SELECT category_name, order_month, order_quarter, order_year, load_ts,
        sum(order_amount)::DECIMAL(28, 2) AS amount, count(DISTINCT order_sk) AS total_orders
    FROM sales_enriched GROUP BY ALL
), summed AS (
    SELECT *, sum(amount) OVER category AS lifetime, count(amount) OVER category AS valued,
        stddev_samp(amount) OVER category AS deviation,
        (sum(amount) OVER (PARTITION BY category_name, order_quarter))::DECIMAL(28, 2) AS in_quarter
    FROM months
    WINDOW category AS (PARTITION BY category_name)
), compared AS (
    SELECT *, lag(in_quarter) OVER (category ORDER BY order_month) AS earlier,
        if(bool_or(amount IS NULL) OVER category, NULL, max(amount) OVER category) AS highest,
        min(amount) OVER category AS lowest
    FROM summed WHERE order_month IS NOT NULL
    WINDOW category AS (PARTITION BY category_name)
)
SELECT category_name, order_month, order_year, amount AS monthly_revenue, total_orders,
    in_quarter AS quarterly_revenue,
    @ratio(100 * in_quarter - 100 * earlier, earlier, 28, 2) AS qoq_growth_pct,
    amount IS NOT DISTINCT FROM highest AS is_best_month,
    amount IS NOT DISTINCT FROM lowest AS is_worst_month,
    @ratio(lifetime, valued, 28, 2) AS avg_monthly_revenue,
    round(100 * deviation / nullif(lifetime / valued, 0), 2) AS coefficient_of_variation, load_ts
FROM compared
