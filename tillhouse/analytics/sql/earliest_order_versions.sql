SELECT * EXCLUDE (is_bad)
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY order_key
    ORDER BY modified_date, customer_id NULLS FIRST, order_date NULLS FIRST, ship_date NULLS FIRST,
             order_status, total_amount, payment_method, shipping_address NULLS FIRST, insert_date,
             batch_date
) = 1
