WITH matched AS (
    SELECT date_trunc('month', @date(s.order_date))::DATE AS order_month,
        coalesce(@trim(g.category_name), 'Unknown') AS category_name, s.order_id,
        @decimal(s.order_amount, 18, 2) AS amount, @integer(s.order_quantity) AS units
    FROM load_sales_files s
    LEFT JOIN load_master_files c
        ON c.file_kind = 'customer' AND c.customer_id = coalesce(s.customer_id, 'NULL')
    LEFT JOIN load_master_files p
        ON p.file_kind = 'product' AND p.product_id = coalesce(s.product_id, 'NULL')
    LEFT JOIN load_master_files g
        ON g.file_kind = 'product_category' AND g.product_id = coalesce(s.product_id, 'NULL')
    WHERE s.order_id IS NOT NULL
)
SELECT * EXCLUDE (priced), @ratio(total_revenue, priced, 18, 2) AS avg_order_value,
    TIMESTAMP '2025-01-06 06:00:00' AS load_ts
FROM (
    SELECT order_month, category_name, sum(amount)::DECIMAL(28, 2) AS total_revenue,
        count(DISTINCT order_id) AS total_orders,
        TRY_CAST(sum(units) AS BIGINT) AS total_units_sold, count(amount) AS priced
    FROM matched GROUP BY ALL
)
