WITH versions(table_name, key, load_ts, record_id) AS (
    SELECT 'silver_sales', order_sk, load_ts, record_id FROM sales_versions
    UNION ALL SELECT 'silver_customers', customer_sk, load_ts, record_id FROM customer_versions
    UNION ALL SELECT 'silver_products', product_sk, load_ts, record_id FROM product_versions
    UNION ALL SELECT 'silver_product_category', product_category_sk, load_ts, record_id
        FROM category_versions
), arrivals(table_name, load_ts, rows_delivered) AS (
    SELECT 'silver_sales', load_ts, count(*) FROM sales_deliveries GROUP BY ALL
    UNION ALL SELECT 'silver_customers', load_ts, count(*) FROM customer_deliveries GROUP BY ALL
    UNION ALL SELECT 'silver_products', load_ts, count(*) FROM product_deliveries GROUP BY ALL
    UNION ALL SELECT 'silver_product_category', load_ts, count(*) FROM category_deliveries GROUP BY ALL
), loaded AS (
    FROM versions
    QUALIFY record_id IS NULL OR load_ts > coalesce(
        max(load_ts) FILTER (record_id IS NULL) OVER (PARTITION BY table_name), '1900-01-01')
), dated AS (
    SELECT *, min(load_ts) OVER (PARTITION BY table_name, key) AS first_seen FROM loaded
    QUALIFY record_id IS NOT NULL
)
SELECT table_name, load_ts, rows_delivered, rows_delivered - count(key) AS rows_skipped,
    count(key) - count(DISTINCT key) AS rows_superseded,
    count(DISTINCT key) FILTER (first_seen < load_ts) AS keys_updated,
    count(DISTINCT key) FILTER (first_seen = load_ts) AS keys_inserted
FROM arrivals LEFT JOIN dated USING (table_name, load_ts)
GROUP BY table_name, load_ts, rows_delivered
