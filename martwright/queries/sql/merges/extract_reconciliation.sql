-- Each side's latest row of a key, as the names and the texts of its compared columns.
WITH sales AS (
    SELECT 'silver' AS side, * FROM merge_sales
    UNION ALL BY NAME
    SELECT 'extract' AS side, @key(e.order_id) AS order_sk, @trim(e.order_id) AS order_id,
        @trim(e.product_id) AS product_id, @trim(e.customer_id) AS customer_id,
        @date(e.order_date) AS order_date, @timestamp(e.created_at) AS created_at,
        @decimal(e.order_amount, 18, 2) AS order_amount, @integer(e.order_quantity) AS order_quantity,
        coalesce(@decimal(e.discount_applied, 8, 4), 0) AS discount_applied,
        coalesce(@decimal(e.shipping_cost, 18, 2), 0) AS shipping_cost,
        @lower(e.payment_method) AS payment_method
    FROM extract_sales_fact e WHERE e.order_id IS NOT NULL
), customers AS (
    SELECT 'silver' AS side, * FROM merge_customers
    UNION ALL BY NAME
    SELECT 'extract' AS side, @key(e.customer_id) AS customer_sk, @trim(e.customer_id) AS customer_id,
        @trim(e.customer_name) AS customer_name, @lower(e.customer_email) AS customer_email,
        @lower(e.status) AS status, @date(start_date) AS valid_from, @date(end_date) AS valid_to
    FROM extract_customers e WHERE e.customer_id IS NOT NULL
), products AS (
    SELECT 'silver' AS side, * FROM merge_products
    UNION ALL BY NAME
    SELECT 'extract' AS side, @key(e.product_id) AS product_sk, @trim(e.product_id) AS product_id,
        @trim(e.product_category_id) AS product_category_id, @trim(e.product_name) AS product_name
    FROM extract_products e WHERE e.product_id IS NOT NULL
), categories AS (
    SELECT 'silver' AS side, * FROM merge_product_category
    UNION ALL BY NAME
    SELECT 'extract' AS side, @key(e.product_id, e.category_id) AS product_category_sk,
        @trim(e.product_id) AS product_id, @trim(e.category_id) AS category_id,
        @trim(e.category_name) AS category_name, @trim(e.subcategory) AS subcategory,
        @trim(e.brand) AS brand, @trim(e.supplier_id) AS supplier_id,
        @decimal(e.cost_price, 18, 2) AS cost_price, @decimal(e.retail_price, 18, 2) AS retail_price,
        @decimal(e.margin_percent, 8, 2) AS margin_percent, @integer(e.stock_level) AS stock_level,
        @integer(e.reorder_point) AS reorder_point,
        @lower(discontinued) IS NOT DISTINCT FROM 'true' AS is_discontinued,
        @date(e.launch_date) AS launch_date, @date(e.last_updated) AS last_updated
    FROM extract_product_category e WHERE e.product_id IS NOT NULL
), latest(table_name, side, row_key, natural_id, is_archived, fields) AS (
    (SELECT DISTINCT ON (side, order_sk) 'silver_sales', side, order_sk, order_id,
        order_date < '2024-07-01',
        to_json(struct_pack(order_id, product_id, customer_id, order_date, created_at, order_amount,
            order_quantity, discount_applied, shipping_cost, payment_method))
    FROM sales
    ORDER BY created_at DESC, order_amount DESC, order_date DESC, order_quantity DESC,
        discount_applied DESC, shipping_cost DESC, payment_method DESC, customer_id DESC,
        product_id DESC)
    UNION ALL
    (SELECT DISTINCT ON (side, customer_sk) 'silver_customers', side, customer_sk, customer_id, false,
        to_json(struct_pack(customer_id, customer_name, customer_email, status, valid_from, valid_to))
    FROM customers
    ORDER BY valid_from DESC, valid_to DESC, status DESC, customer_email DESC, customer_name DESC)
    UNION ALL
    (SELECT DISTINCT ON (side, product_sk) 'silver_products', side, product_sk, product_id, false,
        to_json(struct_pack(product_id, product_category_id, product_name))
    FROM products ORDER BY product_name DESC, product_category_id DESC)
    UNION ALL
    (SELECT DISTINCT ON (side, product_category_sk)
        'silver_product_category', side, product_category_sk, product_id, false,
        to_json(struct_pack(product_id, category_id, category_name, subcategory, brand, supplier_id,
            cost_price, retail_price, margin_percent, stock_level, reorder_point, is_discontinued,
            launch_date, last_updated))
    FROM categories
    ORDER BY last_updated DESC, category_name DESC, cost_price DESC, retail_price DESC,
        product_id DESC, category_id DESC, subcategory DESC, brand DESC, supplier_id DESC,
        margin_percent DESC, stock_level DESC, reorder_point DESC, is_discontinued DESC,
        launch_date DESC)
), compared AS (
    SELECT table_name, row_key, coalesce(theirs.natural_id, ours.natural_id) AS natural_id,
        CASE WHEN ours.side IS NULL THEN 'missing' WHEN theirs.side IS NULL THEN 'stale'
            ELSE 'changed' END AS difference,
        [name FOR name IN json_keys(ours.fields)
            IF (ours.fields ->> name) IS DISTINCT FROM (theirs.fields ->> name)] AS differing,
        ours.is_archived
    FROM (FROM latest WHERE side = 'silver') ours
    FULL JOIN (FROM latest WHERE side = 'extract') theirs USING (table_name, row_key)
)
SELECT table_name, row_key, natural_id, difference,
    if(difference = 'changed', array_to_string(differing, ','), NULL) AS changed_columns
FROM compared
WHERE CASE difference WHEN 'changed' THEN len(differing) > 0
    WHEN 'stale' THEN is_archived IS NOT TRUE ELSE true END
