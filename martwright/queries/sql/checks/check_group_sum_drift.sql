WITH series AS (
    SELECT product_id, list(amount ORDER BY order_month DESC) AS sums
    FROM (
        SELECT product_id, order_month, sum(order_amount)::DECIMAL(28, 2) AS amount
        FROM silver_sales WHERE order_month IS NOT NULL GROUP BY ALL
    )
    GROUP BY product_id
)
SELECT product_id AS group_value, sums[1] AS total_sum,
    @ratio(earlier, months, 28, 2) AS historical_avg_sum,
    abs(@ratio(100 * months * total_sum - 100 * earlier, earlier, 28, 2)) AS pct_deviation,
    50::DECIMAL(8, 2) AS max_allowed_pct_deviation,
    CASE sign(total_sum) WHEN 0 THEN 'zero_sum' WHEN -1 THEN 'below_min' ELSE 'drift' END
        AS violation_reason
FROM (SELECT *, list_sum(sums[2:31]) AS earlier, list_count(sums[2:31]) AS months FROM series)
WHERE total_sum <= 0 OR pct_deviation > 50
