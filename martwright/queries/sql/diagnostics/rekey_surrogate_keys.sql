SELECT order_id, product_id, day AS order_date,
    md5(array_to_string(fields, '||')) AS old_key, md5(array_to_string(fields, '~')) AS new_key
FROM (
    SELECT DISTINCT order_id, product_id, @date(order_date) AS day,
        [coalesce(field, 'NULL') FOR field IN [order_id, product_id, day::VARCHAR]] AS fields
    FROM raw_sales_fact
)
