SELECT *, violations = 0 AS passed
FROM (
    @not_null(customer_segments, customer_id, customer_name, customer_tier, total_orders,
        total_purchase_amount, load_ts)
    UNION ALL @unique(customer_segments, customer_id)
    UNION ALL SELECT 'customer_segments', 'customer_id', 'grain_unique', count(*)
        FROM (SELECT 1 FROM customer_segments GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL SELECT 'customer_segments', 'customer_tier', 'accepted_values',
        count(DISTINCT customer_tier)
        FROM customer_segments WHERE customer_tier NOT IN ('High Value', 'Medium Value', 'Low Value')
    UNION ALL @not_null(payment_analysis, payment_method, total_revenue, avg_order_value,
        total_orders, load_ts)
    UNION ALL @unique(payment_analysis, payment_method)
    UNION ALL @positive(payment_analysis, total_revenue)
    UNION ALL @percentage(payment_analysis, pct_of_total_revenue)
    UNION ALL @not_null(flagged_orders, order_id, order_date, order_amount, discount_applied,
        shipping_cost, load_ts)
    UNION ALL @unique(flagged_orders, order_id)
    UNION ALL @positive(flagged_orders, order_amount)
)
