SELECT @key(product_id, category_id) AS product_category_sk, @key(product_id) AS product_sk,
    @trim(product_id) AS product_id, @trim(category_id) AS category_id,
    @trim(category_name) AS category_name, @trim(subcategory) AS subcategory,
    @trim(brand) AS brand, @trim(supplier_id) AS supplier_id,
    bought AS cost_price, sold AS retail_price, @decimal(margin_percent, 8, 2) AS margin_percent,
    (sold::DECIMAL(28, 2) - bought)::DECIMAL(28, 2) AS gross_margin_amount,
    stock AS stock_level, minimum AS reorder_point, stock <= minimum AS is_below_reorder_point,
    @lower(discontinued) IS NOT DISTINCT FROM 'true' AS is_discontinued,
    @date(launch_date) AS launch_date, @date(last_updated) AS last_updated, load_ts, record_id
FROM (
    SELECT *, @decimal(cost_price, 18, 2) AS bought, @decimal(retail_price, 18, 2) AS sold,
        @integer(stock_level) AS stock, @integer(reorder_point) AS minimum
    FROM (
        SELECT *, TIMESTAMP '2025-01-06 06:00:00' AS load_ts FROM raw_product_category
        UNION ALL BY NAME FROM category_deliveries
    )
)
WHERE product_id IS NOT NULL
