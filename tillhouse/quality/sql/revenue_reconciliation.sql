SELECT i.datasource,
       CASE WHEN batch_date > first_batch THEN 'ignored'
            WHEN is_bad THEN 'line_quarantined'
            WHEN o.order_key IS NULL THEN 'order_missing'
            WHEN o.is_quarantined THEN 'order_quarantined'
            WHEN year(order_date) NOT BETWEEN 2023 AND 2026 THEN 'outside_calendar'
            WHEN product_key IS NULL THEN 'no_product'
            WHEN customer_key IS NULL THEN 'no_customer'
            ELSE 'reported' END AS outcome,
       count(*) AS line_rows, sum(line_total)::DECIMAL(22, 2) AS revenue
FROM (
    SELECT *, min(batch_date) OVER (PARTITION BY order_item_key) AS first_batch FROM raw_order_items
) i
LEFT JOIN silver_orders o ON o.order_key = concat_ws('-', i.order_id, i.datasource)
LEFT JOIN gold_dim_product ON product_key = concat_ws('-', i.product_id, i.datasource)
LEFT JOIN gold_dim_customer ON customer_key = fk_customer_key
GROUP BY ALL
