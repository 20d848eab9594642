SELECT order_month,
    coalesce(sum(order_amount) FILTER (NOT is_after), 0)::DECIMAL(28, 2) AS revenue_before,
    coalesce(sum(order_amount) FILTER (is_after), 0)::DECIMAL(28, 2) AS revenue_after,
    (revenue_after - revenue_before)::DECIMAL(28, 2) AS revenue_change,
    count(DISTINCT order_sk) FILTER (NOT is_after) AS orders_before,
    count(DISTINCT order_sk) FILTER (is_after) AS orders_after
FROM (SELECT false AS is_after, * FROM silver_sales UNION ALL SELECT true, * FROM merge_sales)
GROUP BY order_month
HAVING revenue_before <> revenue_after OR orders_before <> orders_after
