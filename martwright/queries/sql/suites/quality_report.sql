FROM source_checks
UNION ALL FROM silver_sales_checks
UNION ALL FROM silver_master_checks
UNION ALL FROM enriched_checks
UNION ALL FROM gold_revenue_checks
UNION ALL FROM gold_order_checks
