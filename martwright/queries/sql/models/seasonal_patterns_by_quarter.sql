SELECT months.* REPLACE (quarters.qoq_growth_pct AS qoq_growth_pct)
FROM seasonal_patterns months
JOIN quarterly_growth quarters
    ON months.category_name = quarters.category_name
    AND date_trunc('quarter', order_month) = order_quarter
