WITH waits AS (
    SELECT 'customer_id' AS column_name, load_ts, order_amount,
        (SELECT min(m.load_ts) FROM customer_versions m WHERE m.customer_id = s.customer_id) AS known
    FROM sales_versions s WHERE record_id IS NOT NULL AND customer_id IS NOT NULL
    UNION ALL
    SELECT 'product_id', load_ts, order_amount,
        (SELECT min(m.load_ts) FROM product_versions m WHERE m.product_id = s.product_id)
    FROM sales_versions s WHERE record_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT column_name, load_ts, count(*) AS early_rows,
    sum(order_amount)::DECIMAL(28, 2) AS early_revenue,
    count(*) - count(known) AS still_waiting_rows,
    max(known::DATE - load_ts::DATE)::INT AS longest_wait_days
FROM waits
WHERE known IS NULL OR known > load_ts
GROUP BY column_name, load_ts
