WITH shares AS (
    SELECT delivery, column_name, text, count(*)::HUGEINT AS n,
        sum(count(*)) OVER (PARTITION BY delivery, column_name) AS size
    FROM (
        SELECT if(record_id IS NULL, NULL, load_ts) AS delivery,
            COLUMNS(['payment_method', 'order_quantity', 'discount_applied'])::VARCHAR
        FROM sales_versions
    ) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(* EXCLUDE delivery)))
    GROUP BY delivery, column_name, text
), in_common AS (
    SELECT now.delivery, now.column_name, count(*) - count(usual.n) AS new_values,
        now.size * (SELECT count(*) FROM silver_sales) AS whole,
        coalesce(sum(least(now.n * usual.size, usual.n * now.size)), 0) AS shared
    FROM shares now
    LEFT JOIN (FROM shares WHERE delivery IS NULL) usual
        ON usual.column_name = now.column_name AND usual.text IS NOT DISTINCT FROM now.text
    WHERE now.delivery IS NOT NULL
    GROUP BY now.delivery, now.column_name, now.size
)
SELECT delivery AS load_ts, column_name, new_values,
    @ratio(100 * whole - 100 * shared, whole, 8, 2) AS shifted_pct
FROM in_common
