SELECT order_id, order_amount, stated_shipping AS shipping_cost, order_quantity,
    @ratio(order_amount, order_quantity, 22, 6) AS amount_per_unit,
    if(order_quantity <> 0, @ratio(stated_shipping, order_quantity, 22, 6), 0) AS shipping_per_unit
FROM typed_sales
WHERE record_id IS NULL AND order_id IS NOT NULL
