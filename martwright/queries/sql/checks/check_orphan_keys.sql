SELECT column_name, orphaned_fk, count(*) AS affected_rows,
    concat(count(*), ' rows point to the unknown ', column_name, ' ', coalesce(orphaned_fk, 'null'))
        AS failure_reason
FROM (
    SELECT 'product_id', product_id
    FROM silver_sales ANTI JOIN silver_products USING (product_id) WHERE product_id IS NOT NULL
    UNION ALL
    SELECT 'customer_id', customer_id FROM silver_sales ANTI JOIN silver_customers USING (customer_id)
) orphans(column_name, orphaned_fk)
GROUP BY column_name, orphaned_fk
