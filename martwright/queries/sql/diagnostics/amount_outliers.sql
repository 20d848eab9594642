-- Compares squares of whole cents, and falls back on floating point only where those overflow.
WITH RECURSIVE passes(order_id, product_id, order_amount, cents, pass, is_removed) AS (
    SELECT order_id, product_id, order_amount, (order_amount::DECIMAL(38, 2) * 100)::HUGEINT, 0, false
    FROM silver_sales WHERE product_id IS NOT NULL AND order_amount IS NOT NULL
    UNION ALL
    SELECT order_id, product_id, order_amount, cents, pass + 1, coalesce(
        TRY((n * cents - total) * (n * cents - total) * (n - 1)
            > 9 * n * (n * squares - total * total)),
        abs(cents - total / n) > 3 * deviation
    ) AS is_far
    FROM (
        SELECT *, count(*) OVER product AS n, sum(cents) OVER product AS total,
            sum(cents * cents) OVER product AS squares, stddev_samp(cents) OVER product AS deviation
        FROM passes WHERE NOT is_removed
        WINDOW product AS (PARTITION BY product_id)
    )
    QUALIFY bool_or(is_far) OVER (PARTITION BY product_id)
)
SELECT order_id, product_id, order_amount, pass AS removed_in_round FROM passes WHERE is_removed
