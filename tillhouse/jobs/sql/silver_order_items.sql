SELECT order_item_key, order_item_id, order_id, product_id,
       concat_ws('-', order_id, datasource) AS fk_order_key,
       concat_ws('-', product_id, datasource) AS fk_product_key,
       quantity, unit_price, discount, line_total, insert_date AS src_insert_date, datasource,
       is_bad AS is_quarantined, batch_date::TIMESTAMP AS inserted_date,
       batch_date::TIMESTAMP AS modified_date, true AS is_current
FROM raw_order_items
QUALIFY batch_date = min(batch_date) OVER (PARTITION BY order_item_key)
