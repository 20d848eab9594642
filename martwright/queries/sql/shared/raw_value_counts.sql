SELECT table_name, column_name, text, count(*) AS n
FROM (
    SELECT 'raw_sales_fact' AS table_name, *
    FROM raw_sales_fact UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_customers', *
    FROM raw_customers UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_products', *
    FROM raw_products UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL SELECT 'raw_product_category', *
    FROM raw_product_category UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
)
GROUP BY ALL
