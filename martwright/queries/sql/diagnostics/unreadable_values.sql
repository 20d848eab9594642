SELECT table_name, column_name, text AS raw_value, n AS affected_rows
FROM raw_value_counts
WHERE text IS NOT NULL AND CASE
    WHEN column_name IN ('order_date', 'start_date', 'end_date', 'launch_date', 'last_updated',
        'created_at') THEN @timestamp(text) IS NULL
    WHEN column_name IN ('order_amount', 'shipping_cost', 'cost_price', 'retail_price')
        THEN @decimal(text, 18, 2) IS NULL
    WHEN column_name = 'discount_applied' THEN @decimal(text, 8, 4) IS NULL
    WHEN column_name = 'margin_percent' THEN @decimal(text, 8, 2) IS NULL
    WHEN column_name IN ('order_quantity', 'stock_level', 'reorder_point') THEN @integer(text) IS NULL
END
