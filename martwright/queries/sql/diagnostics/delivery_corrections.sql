WITH versions AS (
    SELECT DISTINCT ON (order_sk, load_ts) order_sk, load_ts, COLUMNS([
        'product_id', 'customer_id', 'order_date', 'order_amount', 'order_quantity',
        'payment_method', 'discount_applied', 'shipping_cost', 'created_at'])::VARCHAR
    FROM sales_versions s
    WHERE record_id IS NULL
        OR load_ts > (SELECT coalesce(max(load_ts), '1900-01-01') FROM silver_sales)
    ORDER BY record_id DESC, s.product_id DESC, s.customer_id DESC, s.order_date DESC,
        s.order_amount DESC, s.order_quantity DESC, s.payment_method DESC,
        s.discount_applied DESC, s.shipping_cost DESC, s.created_at DESC
), updates AS (
    SELECT *, text IS DISTINCT FROM lag(text) OVER in_time AS is_changed
    FROM versions
    UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE (order_sk, load_ts))))
    WINDOW in_time AS (PARTITION BY order_sk, column_name ORDER BY load_ts)
    QUALIFY row_number() OVER in_time > 1
)
SELECT load_ts, count(*) AS keys_updated, column_name, count(*) FILTER (is_changed) AS values_changed
FROM updates
GROUP BY load_ts, column_name
