SELECT product_id || '-' || datasource AS product_key, insert_date, count(*) AS line_count,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(22, 2) AS revenue
FROM (SELECT DISTINCT * EXCLUDE (batch_date) FROM raw_order_items WHERE NOT is_bad)
GROUP BY ALL
