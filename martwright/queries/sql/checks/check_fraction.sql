SELECT discount_applied FROM silver_sales WHERE discount_applied NOT BETWEEN 0 AND 1
