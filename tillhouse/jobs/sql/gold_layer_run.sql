WITH judged(table_name, expectation, action, passed, candidates) AS (
    SELECT 'dim_customer', unnest(['valid_key', 'valid_email']), 'drop',
           unnest([count(customer_key), count(email)]), count(*)
    FROM gold_dim_customer
    UNION ALL
    SELECT 'dim_product', unnest(['valid_key', 'positive_price']), 'drop',
           unnest([count(product_key), count(*) FILTER (price > 0)]), count(*)
    FROM gold_dim_product
    UNION ALL
    SELECT 'dim_product_category', 'valid_key', 'drop', count(category_key), count(*)
    FROM gold_dim_product_category
    UNION ALL
    SELECT 'fact_orders', unnest(['valid_order', 'valid_customer', 'positive_amount']),
           unnest(['drop', 'drop', 'warn']),
           unnest([count(order_key), count(fk_customer_key), count(*) FILTER (line_total > 0)]),
           count(*)
    FROM gold_fact_orders
)
SELECT * EXCLUDE (candidates), candidates - passed AS failed FROM judged
