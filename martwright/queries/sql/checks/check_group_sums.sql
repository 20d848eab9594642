SELECT product_id AS group_value, order_month AS period,
    sum(order_amount)::DECIMAL(28, 2) AS total_sum,
    CASE sign(total_sum) WHEN 0 THEN 'zero_sum' WHEN -1 THEN 'below_min' ELSE 'above_max' END
        AS violation_reason
FROM silver_sales
GROUP BY product_id, order_month
HAVING total_sum <= 0 OR total_sum > 5000
