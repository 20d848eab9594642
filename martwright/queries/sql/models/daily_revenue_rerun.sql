SELECT * REPLACE (TIMESTAMP '2025-01-07 06:00:00' AS load_ts)
FROM daily_revenue
WHERE month(order_date) = 6
