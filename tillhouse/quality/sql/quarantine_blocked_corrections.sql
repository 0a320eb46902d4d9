WITH stored_rows AS (
    SELECT 'orders' AS table_name, order_key AS record_key, inserted_date, is_quarantined
    FROM silver_orders
    UNION ALL
    SELECT 'order_items', order_item_key, inserted_date, is_quarantined FROM silver_order_items
), valid_rows AS (
    SELECT 'orders' AS table_name, order_key AS record_key, batch_date
    FROM raw_orders WHERE NOT is_bad
    UNION
    SELECT 'order_items', order_item_key, batch_date FROM raw_order_items WHERE NOT is_bad
)
SELECT table_name, record_key, inserted_date::DATE AS stored_batch,
       min(batch_date) AS first_valid_batch
FROM stored_rows JOIN valid_rows USING (table_name, record_key)
WHERE batch_date > inserted_date
GROUP BY ALL
HAVING bool_and(is_quarantined)
