WITH spans AS (
    SELECT product_id, category_name, coalesce(effective_to, 'infinity') AS ends,
        lag(effective_to, 1, '-infinity') OVER (PARTITION BY product_id ORDER BY effective_from)
            AS starts
    FROM category_price_history
)
SELECT order_month, coalesce(category_name, 'Unknown') AS category_name,
    sum(order_amount)::DECIMAL(28, 2) AS total_revenue, count(*) AS sales_rows
FROM merge_sales s
LEFT JOIN spans ON s.product_id = spans.product_id
    AND starts <= coalesce(created_at, load_ts) AND coalesce(created_at, load_ts) < ends
GROUP BY ALL
