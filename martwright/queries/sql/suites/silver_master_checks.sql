SELECT *, violations = 0 AS passed
FROM (
    @not_null(silver_customers, customer_sk, customer_id, customer_email, status, is_active,
        valid_from, load_ts)
    UNION ALL @unique(silver_customers, customer_sk, customer_id, customer_email)
    UNION ALL @accepted_values(silver_customers, status)
    UNION ALL @not_null(silver_products, product_sk, product_id, product_name, load_ts)
    UNION ALL @unique(silver_products, product_sk, product_id)
    UNION ALL @not_null(silver_product_category, product_category_sk, product_id, product_sk,
        category_name, cost_price, retail_price, margin_percent, is_discontinued, load_ts)
    UNION ALL @unique(silver_product_category, product_category_sk, product_id)
    UNION ALL @accepted_values(silver_product_category, category_name)
    UNION ALL @positive(silver_product_category, cost_price, retail_price)
    UNION ALL @percentage(silver_product_category, margin_percent)
)
