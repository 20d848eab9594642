SELECT file_name, fields[1] AS order_id, fields[2] AS product_id, fields[3] AS customer_id,
    fields[4] AS order_date, fields[5] AS order_amount, fields[6] AS order_quantity,
    fields[7] AS payment_method, fields[8] AS discount_applied, fields[9] AS shipping_cost,
    fields[10] AS created_at
FROM csv_lines
WHERE file_kind = 'sales_fact' AND outcome = 'loaded'
