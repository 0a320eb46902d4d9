-- Every row of every store table, with its fields as JSON.
SELECT 'a_customers' AS name, batch_date, to_json(t) AS fields FROM a_customers t
UNION ALL SELECT 'b_customer_info', batch_date, to_json(t) FROM b_customer_info t
UNION ALL SELECT 'a_products', batch_date, to_json(t) FROM a_products t
UNION ALL SELECT 'b_product_catalog', batch_date, to_json(t) FROM b_product_catalog t
UNION ALL SELECT 'a_orders', batch_date, to_json(t) FROM a_orders t
UNION ALL SELECT 'b_order_log', batch_date, to_json(t) FROM b_order_log t
UNION ALL SELECT 'a_order_items', batch_date, to_json(t) FROM a_order_items t
UNION ALL SELECT 'b_order_details', batch_date, to_json(t) FROM b_order_details t
UNION ALL SELECT 'a_product_categories', NULL, to_json(t) FROM a_product_categories t
UNION ALL SELECT 'b_product_categories', NULL, to_json(t) FROM b_product_categories t
