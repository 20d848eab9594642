WITH days AS (
    SELECT category_name, order_date AS day, sum(order_amount) AS amount
    FROM sales_enriched GROUP BY ALL
), calendar AS (
    SELECT category_name, DATE '2024-01-01' + unnest(range(366))::INT AS order_date
    FROM (SELECT DISTINCT category_name FROM days WHERE year(day) = 2024)
)
SELECT category_name, order_date, revenue, @ratio(week, 7, 28, 2) AS avg_7_days, year_to_date,
    revenue_last_year
FROM (
    SELECT category_name, order_date,
        coalesce(sum(amount) FILTER (day = order_date), 0)::DECIMAL(28, 2) AS revenue,
        coalesce(sum(amount) FILTER (order_date - day BETWEEN 0 AND 6), 0) AS week,
        coalesce(sum(amount) FILTER (day BETWEEN '2024-01-01' AND order_date), 0)::DECIMAL(28, 2)
            AS year_to_date,
        coalesce(sum(amount) FILTER (order_date - day = 364), 0)::DECIMAL(28, 2) AS revenue_last_year
    FROM calendar JOIN days USING (category_name)
    GROUP BY category_name, order_date
)
