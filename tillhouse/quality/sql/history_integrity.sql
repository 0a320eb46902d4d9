WITH versions AS (
    SELECT 'customers' AS table_name, datasource, customer_key AS key, inserted_date,
           modified_date, is_current
    FROM silver_customers
    UNION ALL
    SELECT 'products', datasource, product_key, inserted_date, modified_date, is_current
    FROM silver_products
), chains AS (
    SELECT table_name, datasource, count(*) AS n,
           list(if(is_current, NULL, modified_date) ORDER BY inserted_date) AS ends,
           list(inserted_date ORDER BY inserted_date)[2:] || [NULL] AS next_starts
    FROM versions
    GROUP BY table_name, datasource, key
)
SELECT table_name, datasource, count(*) AS keys, sum(n)::BIGINT AS versions,
       max(n) AS most_versions, count(*) FILTER (ends IS DISTINCT FROM next_starts) AS broken_keys
FROM chains
GROUP BY ALL
