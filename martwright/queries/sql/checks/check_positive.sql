SELECT order_amount, count(*) AS failing_rows FROM silver_sales GROUP BY ALL HAVING order_amount <= 0
