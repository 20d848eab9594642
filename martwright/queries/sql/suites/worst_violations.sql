SELECT check_name, column_name,
    rank() OVER (PARTITION BY check_name, column_name ORDER BY magnitude DESC) AS violation_rank,
    subject, magnitude::DECIMAL(38, 10) AS magnitude, status
FROM (
    SELECT 'metric_consistency', 'margin_percent', group_value, absolute_diff, 'ERROR'
    FROM check_metric_consistency
    UNION ALL
    SELECT 'grain_unique', 'customer_id,product_id,order_date',
        concat_ws('|', coalesce(customer_id, 'NULL'), coalesce(product_id, 'NULL'),
            coalesce(order_date::VARCHAR, 'NULL')),
        occurrence_count, 'ERROR'
    FROM check_grain_unique
    UNION ALL
    SELECT 'orphan_keys', column_name, orphaned_fk, affected_rows, 'ERROR' FROM check_orphan_keys
    UNION ALL
    SELECT 'freshness', 'created_at', NULL,
        date_diff('hour', date_trunc('hour', max(created_at)), TIMESTAMP '2025-01-06 20:00:00') AS age,
        if(age > 48, 'ERROR', 'WARN')
    FROM silver_sales HAVING age > 12
) found(check_name, column_name, subject, magnitude, status)
