WITH current_rows AS (
    SELECT DISTINCT ON (product_id) *, greatest(stock_level, 0)::HUGEINT AS on_hand
    FROM silver_product_category
    ORDER BY last_updated DESC, stock_level DESC, reorder_point DESC, is_discontinued DESC
), demand AS (
    SELECT product_id, sum(order_quantity) AS units FROM silver_sales
    WHERE order_quantity > 0 AND order_date BETWEEN '2024-10-08' AND '2025-01-05' GROUP BY ALL
)
SELECT product_id, stock_level, reorder_point, TRY_CAST(coalesce(units, 0) AS BIGINT) AS units_sold,
    @ratio(90 * on_hand, units, 28, 2) AS days_of_cover
FROM current_rows LEFT JOIN demand USING (product_id)
WHERE is_below_reorder_point AND NOT is_discontinued
