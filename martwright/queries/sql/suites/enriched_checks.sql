SELECT *, violations = 0 AS passed
FROM (
    @not_null(sales_enriched, order_sk, order_id, order_date, category_name, payment_method,
        order_amount, discount_applied)
    UNION ALL @unique(sales_enriched, order_sk, order_id)
    UNION ALL @not_blank(sales_enriched, category_name)
    UNION ALL @positive(sales_enriched, order_amount)
    UNION ALL @fraction(sales_enriched, discount_applied)
    UNION ALL SELECT 'sales_enriched', 'category_name', 'null_rate',
        if(20000 * count(*) FILTER (category_name IS NULL) >= greatest(count(*), 1), 1, 0)
        FROM sales_enriched
)
