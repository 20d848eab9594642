WITH wide AS (
    SELECT s.*, coalesce(category_name, 'Unknown') AS category
    FROM merge_sales s
    LEFT JOIN merge_customers USING (customer_sk)
    LEFT JOIN merge_products USING (product_sk)
    LEFT JOIN merge_product_category USING (product_sk)
), model_rows(model, amount) AS (
    SELECT 'bronze_sales', NULL::DECIMAL(38, 2) FROM raw_sales_fact
    UNION ALL SELECT 'bronze_customers', NULL FROM raw_customers
    UNION ALL SELECT 'bronze_products', NULL FROM raw_products
    UNION ALL SELECT 'bronze_product_category', NULL FROM raw_product_category
    UNION ALL SELECT 'silver_sales', order_amount FROM merge_sales
    UNION ALL SELECT 'silver_customers', NULL FROM merge_customers
    UNION ALL SELECT 'silver_products', NULL FROM merge_products
    UNION ALL SELECT 'silver_product_category', NULL FROM merge_product_category
    UNION ALL SELECT 'sales_enriched', order_amount FROM wide
    UNION ALL SELECT 'revenue_by_category_monthly', sum(order_amount)
        FROM wide GROUP BY order_month, category
    UNION ALL SELECT 'revenue_payment_mix', sum(order_amount)
        FROM wide WHERE order_month IS NOT NULL GROUP BY order_month, category, payment_method
    UNION ALL SELECT 'customer_segments',
        (SELECT coalesce(sum(order_amount), 0) FROM wide WHERE wide.customer_id = c.customer_id)
        FROM merge_customers c
    UNION ALL SELECT 'payment_analysis', sum(order_amount) FROM wide GROUP BY payment_method
    UNION ALL SELECT 'flagged_orders', order_amount FROM wide WHERE is_high_discount OR is_high_shipping
    UNION ALL SELECT 'seasonal_patterns', sum(order_amount)
        FROM wide WHERE order_month IS NOT NULL GROUP BY order_month, category
    UNION ALL SELECT 'daily_revenue', sum(order_amount)
        FROM wide WHERE order_year = 2024 GROUP BY order_date
), models(layer, model) AS (
    SELECT 'bronze', unnest(['bronze_sales', 'bronze_customers', 'bronze_products',
        'bronze_product_category'])
    UNION ALL SELECT 'silver', unnest(['silver_sales', 'silver_customers', 'silver_products',
        'silver_product_category', 'sales_enriched'])
    UNION ALL SELECT 'gold', unnest(['revenue_by_category_monthly', 'revenue_payment_mix',
        'customer_segments', 'payment_analysis', 'flagged_orders', 'seasonal_patterns',
        'daily_revenue'])
)
SELECT model, layer, layer = 'bronze' OR model = 'sales_enriched' AS is_view,
    count(model_rows.model) AS row_count, sum(amount)::DECIMAL(28, 2) AS revenue
FROM models LEFT JOIN model_rows USING (model)
GROUP BY ALL
