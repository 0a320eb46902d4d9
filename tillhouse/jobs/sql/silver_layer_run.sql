SELECT 'customers' AS table_name, count(*) AS row_count FROM silver_customers
UNION ALL SELECT 'products', count(*) FROM silver_products
UNION ALL SELECT 'orders', count(*) FROM silver_orders
UNION ALL SELECT 'order_items', count(*) FROM silver_order_items
UNION ALL SELECT 'product_categories', count(*) FROM silver_product_categories
UNION ALL SELECT 'product_reviews', count(*) FROM silver_product_reviews
