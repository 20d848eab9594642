SELECT *, violations = 0 AS passed
FROM (
    @not_null(revenue_by_category_monthly, order_month, category_name, total_revenue, total_orders,
        load_ts)
    UNION ALL @positive(revenue_by_category_monthly, total_revenue)
    UNION ALL @freshness(revenue_by_category_monthly, load_ts)
    UNION ALL @not_null(revenue_payment_mix, order_month, category_name, payment_method, load_ts)
    UNION ALL @percentage(revenue_payment_mix, pct_revenue_by_payment)
    UNION ALL @not_null(seasonal_patterns, category_name, order_month, monthly_revenue,
        coefficient_of_variation, is_best_month, is_worst_month, load_ts)
    UNION ALL SELECT 'seasonal_patterns', 'category_name,order_month', 'grain_unique', count(*)
        FROM (SELECT 1 FROM seasonal_patterns GROUP BY category_name, order_month HAVING count(*) > 1)
    UNION ALL @not_null(daily_revenue, order_date, total_revenue, total_orders, load_ts)
    UNION ALL @unique(daily_revenue, order_date)
)
