SELECT category_id AS key_value, category_name AS actual_value, count(*) AS affected_rows,
    first(category_name) OVER (PARTITION BY category_id ORDER BY count(*) DESC, category_name)
        AS usual_value
FROM silver_product_category
WHERE category_id IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_id, category_name
QUALIFY actual_value <> usual_value
