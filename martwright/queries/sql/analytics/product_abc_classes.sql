WITH sold AS (
    SELECT product_id, coalesce(sum(order_amount), 0)::DECIMAL(28, 2) AS revenue,
        greatest(revenue, 0) AS earned
    FROM silver_sales WHERE product_id IS NOT NULL GROUP BY product_id
)
SELECT product_id, revenue, @ratio(100 * above, overall, 8, 2) AS pct_revenue_above,
    CASE WHEN above < 0.80 * overall THEN 'A' WHEN above < 0.95 * overall THEN 'B' ELSE 'C' END
        AS abc_class
FROM (
    SELECT *, sum(earned) OVER () AS overall, overall - sum(earned) OVER (ORDER BY revenue) AS above
    FROM sold
)
