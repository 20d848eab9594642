-- Each feed is a lane of three steps; from the enriched view on, every lane is upstream.
WITH lanes(lane, names) AS (
    VALUES (1, ['raw_sales_fact', 'bronze_sales', 'silver_sales']),
        (2, ['raw_customers', 'bronze_customers', 'silver_customers']),
        (3, ['raw_products', 'bronze_products', 'silver_products']),
        (4, ['raw_product_category', 'bronze_product_category', 'silver_product_category'])
), sizes AS (
    SELECT model AS table_name, row_count FROM build_full_refresh
    UNION ALL SELECT names[1], row_count FROM build_full_refresh JOIN lanes ON model = names[2]
), judged AS (
    SELECT table_name, row_count, lane,
        coalesce(list_position(names, table_name), if(table_name = 'sales_enriched', 4, 5)) AS step,
        count(*) FILTER (violations * 100 > 1.5 * row_count) AS blocking
    FROM sizes JOIN quality_report USING (table_name)
    LEFT JOIN lanes ON list_contains(names, table_name)
    GROUP BY ALL
)
SELECT table_name,
    CASE WHEN is_skipped THEN 'skipped' WHEN blocking > 0 THEN 'failed' ELSE 'passed' END AS status,
    if(is_skipped, NULL, row_count) AS row_count, if(is_skipped, NULL, blocking) AS blocking_checks
FROM (
    SELECT *, EXISTS (
        FROM judged upstream
        WHERE upstream.blocking > 0 AND upstream.step < own.step
            AND (own.lane IS NULL OR own.lane = upstream.lane)
    ) AS is_skipped
    FROM judged own
)
