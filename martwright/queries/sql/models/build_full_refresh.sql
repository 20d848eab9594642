SELECT model, layer, row_count, revenue::DECIMAL(28, 2) AS revenue
FROM (
    SELECT 'bronze_sales', 'bronze', count(*), NULL FROM raw_sales_fact
    UNION ALL SELECT 'bronze_customers', 'bronze', count(*), NULL FROM raw_customers
    UNION ALL SELECT 'bronze_products', 'bronze', count(*), NULL FROM raw_products
    UNION ALL SELECT 'bronze_product_category', 'bronze', count(*), NULL FROM raw_product_category
    UNION ALL SELECT 'silver_sales', 'silver', count(*), sum(order_amount) FROM silver_sales
    UNION ALL SELECT 'silver_customers', 'silver', count(*), NULL FROM silver_customers
    UNION ALL SELECT 'silver_products', 'silver', count(*), NULL FROM silver_products
    UNION ALL SELECT 'silver_product_category', 'silver', count(*), NULL FROM silver_product_category
    UNION ALL SELECT 'sales_enriched', 'silver', count(*), sum(order_amount) FROM sales_enriched
    UNION ALL SELECT 'revenue_by_category_monthly', 'gold', count(*), sum(total_revenue)
        FROM revenue_by_category_monthly
    UNION ALL SELECT 'revenue_payment_mix', 'gold', count(*), sum(revenue_by_method)
        FROM revenue_payment_mix
    UNION ALL SELECT 'customer_segments', 'gold', count(*), sum(total_purchase_amount)
        FROM customer_segments
    UNION ALL SELECT 'payment_analysis', 'gold', count(*), sum(total_revenue) FROM payment_analysis
    UNION ALL SELECT 'flagged_orders', 'gold', count(*), sum(order_amount) FROM flagged_orders
    UNION ALL SELECT 'seasonal_patterns', 'gold', count(*), sum(monthly_revenue) FROM seasonal_patterns
    UNION ALL SELECT 'daily_revenue', 'gold', count(*), sum(total_revenue) FROM daily_revenue
) totals(model, layer, row_count, revenue)
