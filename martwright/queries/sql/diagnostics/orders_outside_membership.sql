SELECT order_id, s.customer_id, order_date, order_amount,
    if(bool_and(coalesce(valid_from > order_date, false)), 'before_start', 'after_end') AS reason
FROM (SELECT *, row_number() OVER () AS sale FROM silver_sales WHERE order_date IS NOT NULL) s
JOIN silver_customers USING (customer_sk)
GROUP BY sale, order_id, s.customer_id, order_date, order_amount
HAVING bool_and(coalesce(valid_from > order_date OR valid_to < order_date, false))
