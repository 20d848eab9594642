SELECT customer_id, product_id, order_date, count(*) AS occurrence_count,
    concat(count(*), ' rows share their customer_id, product_id, order_date') AS failure_reason
FROM silver_sales
GROUP BY customer_id, product_id, order_date
HAVING count(*) > 1
