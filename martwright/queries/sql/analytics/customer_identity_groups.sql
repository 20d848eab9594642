WITH RECURSIVE links AS (
    SELECT DISTINCT a.customer_id AS here, b.customer_id AS there
    FROM silver_customers a JOIN silver_customers b USING (customer_email)
    WHERE contains(customer_email, '@')
), reachable(customer_id, here) AS (
    SELECT customer_id, customer_id FROM silver_customers
    UNION SELECT customer_id, there FROM reachable JOIN links USING (here)
)
SELECT customer_id, group_id, count(*) OVER members AS group_size,
    coalesce(sum(spend) OVER members, 0)::DECIMAL(28, 2) AS group_spend
FROM (SELECT customer_id, min(here) AS group_id FROM reachable GROUP BY ALL)
LEFT JOIN (
    SELECT customer_id, sum(order_amount) AS spend FROM silver_sales GROUP BY ALL
) USING (customer_id)
WINDOW members AS (PARTITION BY group_id)
