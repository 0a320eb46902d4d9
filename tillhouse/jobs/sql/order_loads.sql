-- The row that each load offers for each order.
SELECT order_key, order_id, customer_id, concat_ws('-', customer_id, datasource) AS fk_customer_key,
       order_date, ship_date, order_status, total_amount, payment_method, shipping_address,
       insert_date AS src_insert_date, modified_date AS src_modified_date, datasource,
       is_bad AS is_quarantined, batch_date::TIMESTAMP AS loaded
FROM raw_orders
QUALIFY row_number() OVER (
    PARTITION BY order_key, batch_date
    ORDER BY modified_date DESC, customer_id DESC, order_date DESC, ship_date DESC,
             order_status DESC, total_amount DESC, payment_method DESC, shipping_address DESC,
             insert_date DESC
) = 1
