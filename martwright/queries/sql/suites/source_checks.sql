SELECT *, violations = 0 AS passed
FROM (
    @not_null(raw_sales_fact, order_id, product_id, customer_id, order_date, order_amount,
        payment_method)
    UNION ALL @unique(raw_sales_fact, order_id)
    UNION ALL @accepted_values(raw_sales_fact, payment_method)
    UNION ALL @not_null(raw_customers, customer_id, customer_email)
    UNION ALL @unique(raw_customers, customer_id, customer_email)
    UNION ALL @accepted_values(raw_customers, status)
    UNION ALL @not_null(raw_products, product_id)
    UNION ALL @unique(raw_products, product_id)
    UNION ALL @not_null(raw_product_category, product_id)
    UNION ALL @unique(raw_product_category, product_id)
    UNION ALL @accepted_values(raw_product_category, category_name)
    UNION ALL @not_null(bronze_sales, order_id, order_amount, payment_method, load_ts)
    UNION ALL @not_null(bronze_customers, customer_id, load_ts)
    UNION ALL @not_null(bronze_products, product_id, load_ts)
    UNION ALL @not_null(bronze_product_category, product_id, load_ts)
)
