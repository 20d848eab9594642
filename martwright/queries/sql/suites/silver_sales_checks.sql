WITH days AS (
    SELECT order_date, count(*) AS raw_rows, count(order_id) AS silver_rows
    FROM typed_sales WHERE record_id IS NULL GROUP BY ALL
)
SELECT *, violations = 0 AS passed
FROM (
    @not_null(silver_sales, order_sk, customer_sk, product_sk, order_id, order_date, order_amount,
        order_quantity, discount_applied, shipping_cost, payment_method, net_order_amount,
        is_zero_quantity, is_high_discount, is_high_shipping, load_ts)
    UNION ALL @unique(silver_sales, order_sk, order_id)
    UNION ALL @positive(silver_sales, order_amount)
    UNION ALL @fraction(silver_sales, discount_applied)
    UNION ALL @not_negative(silver_sales, shipping_cost)
    UNION ALL @accepted_values(silver_sales, payment_method)
    UNION ALL @not_blank(silver_sales, payment_method)
    UNION ALL @freshness(silver_sales, load_ts)
    UNION ALL SELECT 'silver_sales', 'order_sk', 'null_keys', least(count(*), 1)
        FROM silver_sales WHERE order_sk IS NULL
    UNION ALL SELECT 'silver_sales', 'order_sk', 'duplicate_keys', count(*)
        FROM (SELECT 1 FROM silver_sales GROUP BY order_sk, order_id HAVING count(*) > 1)
    UNION ALL SELECT 'silver_sales', 'order_date', 'no_future_dates', count(*) FROM check_no_future_dates
    UNION ALL SELECT 'silver_sales', 'order_date', 'no_data_loss', count(*) FROM check_no_data_loss
    UNION ALL SELECT 'silver_sales', 'order_date', 'row_counts',
        count(*) FILTER (order_date IS NULL OR raw_rows <> silver_rows)
            + count(*) FILTER (order_date IS NULL AND silver_rows > 0)
        FROM days
    UNION ALL SELECT 'silver_sales', 'order_amount', 'group_sums', count(*)
        FROM (SELECT 1 FROM silver_sales GROUP BY product_id HAVING sum(order_amount) <= 0)
    UNION ALL SELECT 'silver_sales', 'net_order_amount', 'metric_consistency', count(*)
        FROM silver_sales
        WHERE abs(net_order_amount - order_amount::DECIMAL(28, 2) * (1 - discount_applied)) > 0.01
)
