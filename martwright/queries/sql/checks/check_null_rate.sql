SELECT column_name, total_rows, non_null_rows, total_rows - non_null_rows AS null_rows,
    @ratio(100 * null_rows, total_rows, 8, 2) AS null_pct, 0::DECIMAL(8, 2) AS max_allowed_null_pct,
    concat(column_name, ' is null in ', null_pct, '% of the rows') AS failure_reason
FROM (
    UNPIVOT (
        SELECT count(*) AS total_rows, count(COLUMNS([
            'customer_id', 'product_id', 'order_date', 'created_at', 'order_amount',
            'order_quantity', 'discount_applied', 'shipping_cost', 'payment_method']))
        FROM silver_sales
    ) ON COLUMNS(* EXCLUDE total_rows) INTO NAME column_name VALUE non_null_rows
)
WHERE null_pct > 0
