WITH arrived(table_name, batch_date, source_rows, offered) AS (
    SELECT 'customers', batch_date, count(*), count(DISTINCT customer_key)
    FROM raw_customers GROUP BY ALL
    UNION ALL
    SELECT 'products', batch_date, count(*), count(DISTINCT product_key)
    FROM raw_products GROUP BY ALL
    UNION ALL
    SELECT 'orders', batch_date, count(*), count(DISTINCT order_key) FROM raw_orders GROUP BY ALL
    UNION ALL
    SELECT 'order_items', batch_date, count(*), count(*) FROM raw_order_items GROUP BY ALL
), stored_rows AS (
    SELECT 'customers' AS table_name, inserted_date, modified_date, is_current FROM silver_customers
    UNION ALL SELECT 'products', inserted_date, modified_date, is_current FROM silver_products
    UNION ALL SELECT 'orders', inserted_date, modified_date, is_current FROM silver_orders
    UNION ALL SELECT 'order_items', inserted_date, modified_date, is_current FROM silver_order_items
)
SELECT table_name, batch_date, source_rows, source_rows - offered AS duplicate_rows,
       count(*) FILTER (inserted_date = batch_date) AS inserted_rows,
       offered - inserted_rows AS ignored_rows,
       count(*) FILTER (modified_date = batch_date AND NOT is_current) AS expired_rows
FROM arrived JOIN stored_rows USING (table_name)
GROUP BY table_name, batch_date, source_rows, offered
