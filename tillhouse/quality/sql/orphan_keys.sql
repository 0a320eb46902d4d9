WITH children(child_table, parent_table, parent_key) AS (
    SELECT 'order_items', unnest(['orders', 'products']), unnest([fk_order_key, fk_product_key])
    FROM silver_order_items WHERE NOT is_quarantined
    UNION ALL
    SELECT 'orders', 'customers', fk_customer_key FROM silver_orders WHERE NOT is_quarantined
    UNION ALL
    SELECT 'product_reviews', unnest(['products', 'customers']),
           concat_ws('-', unnest([product_id, customer_id]), datasource)
    FROM silver_product_reviews WHERE NOT is_quarantined
), parents(parent_table, parent_key, is_quarantined) AS (
    SELECT 'orders', order_key, is_quarantined FROM silver_orders
    UNION ALL SELECT 'products', product_key, is_quarantined FROM silver_products WHERE is_current
    UNION ALL
    SELECT 'customers', customer_key, is_quarantined FROM silver_customers WHERE is_current
)
SELECT child_table, parent_table, parent_key,
       if(is_quarantined, 'quarantined', 'missing') AS problem, count(*) AS child_rows
FROM children LEFT JOIN parents USING (parent_table, parent_key)
WHERE coalesce(is_quarantined, true)
GROUP BY ALL
