WITH released AS (
    SELECT * FROM quarantine_blocked_corrections
), repaired_orders AS (
    SELECT order_key, fk_customer_key, order_date, total_amount, payment_method, order_status,
           datasource, false AS by_order
    FROM silver_orders
    WHERE NOT is_quarantined
    UNION ALL
    SELECT order_key, concat_ws('-', customer_id, datasource), order_date, total_amount,
           payment_method, order_status, datasource, true
    FROM raw_orders
    JOIN released ON table_name = 'orders' AND record_key = order_key
    WHERE batch_date = first_valid_batch AND NOT is_bad
    QUALIFY row_number() OVER (
        PARTITION BY order_key
        ORDER BY modified_date DESC, customer_id DESC, order_date DESC, ship_date DESC,
                 order_status DESC, total_amount DESC, payment_method DESC
    ) = 1
), repaired_lines AS (
    SELECT order_item_key, fk_order_key, fk_product_key, quantity, unit_price, discount, line_total,
           false AS by_line
    FROM silver_order_items
    WHERE NOT is_quarantined
    UNION ALL
    SELECT order_item_key, concat_ws('-', order_id, datasource),
           concat_ws('-', product_id, datasource), quantity, unit_price, discount, line_total, true
    FROM raw_order_items
    JOIN released ON table_name = 'order_items' AND record_key = order_item_key
    WHERE batch_date = first_valid_batch AND NOT is_bad
)
SELECT order_item_key, order_key, fk_customer_key, fk_product_key,
       strftime(order_date, '%Y%m%d')::INT AS fk_date_key, quantity, unit_price, discount,
       line_total, total_amount AS order_total_amount, payment_method, order_status, datasource,
       CASE WHEN NOT by_order THEN 'line' WHEN NOT by_line THEN 'order' ELSE 'both' END AS released
FROM repaired_lines JOIN repaired_orders ON fk_order_key = order_key
WHERE by_line OR by_order
