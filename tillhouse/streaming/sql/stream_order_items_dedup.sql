SELECT DISTINCT * EXCLUDE (order_item_key, batch_date, is_bad) FROM raw_order_items
