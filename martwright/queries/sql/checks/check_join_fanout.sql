SELECT *, @ratio(joined_rows, total_rows, 22, 4) AS row_multiplier,
    1::DECIMAL(8, 4) AS max_allowed_multiplier,
    concat('the join turns ', total_rows, ' rows into ', joined_rows) AS failure_reason
FROM (
    SELECT 'sales_to_categories', (SELECT count(*) FROM silver_sales), count(*)
    FROM silver_sales JOIN silver_product_category USING (product_sk)
    UNION ALL
    SELECT 'sales_to_enriched', (SELECT count(*) FROM silver_sales), count(*)
    FROM silver_sales JOIN sales_enriched USING (order_sk)
    UNION ALL
    SELECT 'products_to_categories', (SELECT count(*) FROM silver_products), count(*)
    FROM silver_products JOIN silver_product_category ON product_category_id = category_id
) sizes(relation, total_rows, joined_rows)
WHERE row_multiplier > 1
