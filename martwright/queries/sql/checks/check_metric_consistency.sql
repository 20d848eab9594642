SELECT product_id AS group_value, margin_percent AS actual_value,
    @ratio(100 * gross_margin_amount, retail_price, 38, 10) AS expected_value,
    abs(actual_value - expected_value) AS absolute_diff, 0.01::DECIMAL(8, 4) AS allowed_tolerance,
    concat(actual_value, ' is stored, but the formula gives ', expected_value) AS failure_reason
FROM silver_product_category
WHERE absolute_diff > 0.01
