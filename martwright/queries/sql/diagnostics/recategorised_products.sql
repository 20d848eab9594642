SELECT product_sk, product_id, category_count, category_rows, coalesce(sold, 0) AS sales_rows,
    coalesce(amount, 0)::DECIMAL(28, 2) AS revenue,
    (revenue * (category_rows - 1))::DECIMAL(28, 2) AS excess_revenue
FROM (
    SELECT product_sk, product_id, count(DISTINCT product_category_sk) AS category_count,
        count(*) AS category_rows
    FROM merge_product_category GROUP BY ALL
)
LEFT JOIN (
    SELECT product_sk, count(*) AS sold, sum(order_amount) AS amount FROM merge_sales GROUP BY ALL
) USING (product_sk)
WHERE category_count > 1
