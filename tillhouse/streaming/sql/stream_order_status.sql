SELECT order_key, order_status, ship_date, total_amount, modified_date AS src_modified_date,
       count(*) OVER (PARTITION BY order_key) AS rows_seen
FROM raw_orders
WHERE trim(order_id, ' ') <> ''
QUALIFY row_number() OVER (
    PARTITION BY order_key
    ORDER BY modified_date DESC, batch_date DESC, order_status DESC, ship_date DESC,
             total_amount DESC
) = 1
