SELECT md5(fields[1]) AS order_sk, @trim(fields[1]) AS order_id, @trim(fields[2]) AS product_id,
    @trim(fields[3]) AS customer_id, @date(fields[4]) AS order_date,
    @decimal(fields[5], 18, 2) AS order_amount, @integer(fields[6]) AS order_quantity,
    @lower(fields[7]) AS payment_method,
    coalesce(@decimal(fields[8], 8, 4), 0)::DECIMAL(8, 4) AS discount_applied,
    coalesce(@decimal(fields[9], 18, 2), 0)::DECIMAL(18, 2) AS shipping_cost,
    @timestamp(fields[10]) AS created_at, file_name
FROM csv_lines
WHERE file_kind = 'sales_fact' AND outcome = 'loaded' AND fields[1] IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY fields[1] ORDER BY file_name DESC, line_no DESC, line_id DESC) = 1
