SELECT * EXCLUDE (priced), @ratio(total_revenue, priced, 18, 2) AS avg_order_value
FROM (
    SELECT order_month, coalesce(category_name, 'Unknown') AS category_name,
        sum(order_amount)::DECIMAL(28, 2) AS total_revenue, count(DISTINCT order_sk) AS total_orders,
        TRY_CAST(sum(order_quantity) AS BIGINT) AS total_units_sold, count(order_amount) AS priced
    FROM merge_sales
    LEFT JOIN merge_customers USING (customer_sk)
    LEFT JOIN merge_products USING (product_sk)
    LEFT JOIN merge_product_category USING (product_sk)
    GROUP BY ALL
)
