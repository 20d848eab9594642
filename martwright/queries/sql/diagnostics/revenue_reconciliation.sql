SELECT date_trunc('month', order_date)::DATE AS order_month,
    count(*) FILTER (layer = 'raw') AS raw_rows,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    count(*) FILTER (layer = 'enriched') AS enriched_rows,
    coalesce(sum(order_amount) FILTER (layer = 'raw'), 0)::DECIMAL(28, 2) AS raw_revenue,
    coalesce(sum(order_amount) FILTER (layer = 'silver'), 0)::DECIMAL(28, 2) AS silver_revenue,
    coalesce(sum(order_amount) FILTER (layer = 'enriched'), 0)::DECIMAL(28, 2) AS enriched_revenue,
    (raw_revenue - silver_revenue)::DECIMAL(28, 2) AS dropped_revenue,
    (enriched_revenue - silver_revenue)::DECIMAL(28, 2) AS inflated_revenue
FROM (
    SELECT 'raw' AS layer, order_date, order_amount FROM typed_sales WHERE record_id IS NULL
    UNION ALL SELECT 'silver', order_date, order_amount FROM silver_sales
    UNION ALL SELECT 'enriched', order_date, order_amount FROM sales_enriched
)
GROUP BY 1
