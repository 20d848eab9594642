WITH current_rows AS (
    SELECT DISTINCT ON (product_id) product_id, category_name, cost_price
    FROM silver_product_category ORDER BY last_updated DESC, category_name DESC, cost_price DESC
), costed AS (
    SELECT *, if(order_amount IS NULL, NULL, order_quantity * cost_price::DECIMAL(38, 2)) AS cost
    FROM silver_sales LEFT JOIN current_rows USING (product_id)
)
SELECT * EXCLUDE (costed_revenue), costed_revenue - total_cost AS margin,
    @ratio(100 * margin, costed_revenue, 38, 2) AS margin_pct
FROM (
    SELECT order_month, coalesce(category_name, 'Unknown') AS category_name,
        sum(order_amount)::DECIMAL(28, 2) AS gross_revenue,
        sum(discount_amount)::DECIMAL(28, 2) AS discounts,
        sum(net_order_amount)::DECIMAL(28, 2) AS net_revenue,
        count(cost) AS costed_rows, sum(cost) AS total_cost,
        sum(net_order_amount) FILTER (cost IS NOT NULL) AS costed_revenue
    FROM costed GROUP BY ALL
)
