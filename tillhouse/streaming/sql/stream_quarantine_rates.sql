SELECT table_name, datasource, date_trunc('week', insert_date)::DATE AS week_start,
       count(*) AS total_rows, count(*) FILTER (is_bad) AS bad_rows, avg(is_bad::INT) AS bad_share
FROM (
    SELECT 'orders' AS table_name, datasource, insert_date, is_bad FROM raw_orders
    UNION ALL
    SELECT 'order_items', datasource, insert_date, is_bad FROM raw_order_items
)
GROUP BY ALL
