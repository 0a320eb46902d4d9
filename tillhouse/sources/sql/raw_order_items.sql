-- Both stores' order lines under the common names, with discounts as fractions.
SELECT concat_ws('-', order_item_id, datasource) AS order_item_key, *,
       coalesce(trim(order_item_id, ' '), '') = '' OR coalesce(trim(order_id, ' '), '') = ''
           OR coalesce(trim(product_id, ' '), '') = '' OR coalesce(quantity, 0) <= 0 AS is_bad
FROM (
    SELECT * REPLACE (discount::DECIMAL(10, 6) AS discount), 'store-a' AS datasource
    FROM a_order_items
    UNION ALL
    SELECT * REPLACE ((discount_pct * 0.01)::DECIMAL(10, 6) AS discount_pct), 'store-b'
    FROM b_order_details
)
