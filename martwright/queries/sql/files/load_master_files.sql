SELECT file_kind, file_name, fields[1] AS customer_id, fields[2] AS customer_name,
    fields[3] AS customer_email, fields[4] AS start_date, fields[5] AS end_date, fields[6] AS status
FROM csv_lines WHERE file_kind = 'customer' AND outcome = 'loaded'
UNION ALL BY NAME
SELECT file_kind, file_name, fields[1] AS product_id, fields[2] AS product_name,
    fields[3] AS product_category_id
FROM csv_lines WHERE file_kind = 'product' AND outcome = 'loaded'
UNION ALL BY NAME
SELECT file_kind, file_name, fields[1] AS product_id, fields[2] AS category_id,
    fields[3] AS category_name, fields[4] AS subcategory, fields[5] AS brand,
    fields[6] AS supplier_id, fields[7] AS cost_price, fields[8] AS retail_price,
    fields[9] AS margin_percent, fields[10] AS stock_level, fields[11] AS reorder_point,
    fields[12] AS discontinued, fields[13] AS launch_date, fields[14] AS last_updated
FROM csv_lines WHERE file_kind = 'product_category' AND outcome = 'loaded'
