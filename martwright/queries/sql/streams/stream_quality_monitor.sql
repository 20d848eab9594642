SELECT load_ts, count(*) AS total_rows, count(*) - count(order_id) AS null_order_ids,
    count(*) - count(*) FILTER (order_date <= load_ts::DATE) AS bad_dates,
    count(*) - count(*) FILTER (order_amount > 0) AS bad_amounts,
    count(*) - count(*) FILTER (payment_method IN (
        SELECT word FROM accepted_words WHERE field = 'payment_method')) AS bad_payments,
    count(product_id) FILTER (product_id NOT IN (
        SELECT product_id FROM silver_products)) AS unknown_products,
    count(*) FILTER (load_ts::DATE - order_date > 7) AS late_rows
FROM typed_sales
WHERE record_id IS NOT NULL
GROUP BY load_ts
