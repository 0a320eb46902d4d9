SELECT i.order_item_key, o.order_key, o.fk_customer_key, i.fk_product_key,
       strftime(o.order_date, '%Y%m%d')::INT AS fk_date_key, i.quantity, i.unit_price, i.discount,
       i.line_total, o.total_amount AS order_total_amount, o.payment_method, o.order_status,
       o.datasource
FROM silver_order_items i JOIN silver_orders o ON i.fk_order_key = o.order_key
WHERE NOT i.is_quarantined AND NOT o.is_quarantined
