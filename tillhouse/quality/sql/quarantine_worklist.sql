WITH cases(table_name, record_key, datasource, checked) AS (
    SELECT 'customers', customer_key, datasource,
           MAP {'customer_id': customer_id, 'email': email, 'first_name': first_name}
    FROM silver_customers WHERE is_quarantined AND is_current
    UNION ALL
    SELECT 'products', product_key, datasource,
           MAP {'price': if(price > 0, 'ok', ''), 'product_id': product_id,
                'product_name': product_name}
    FROM silver_products WHERE is_quarantined AND is_current
    UNION ALL
    SELECT 'orders', order_key, datasource,
           MAP {'customer_id': customer_id, 'order_date': order_date::VARCHAR, 'order_id': order_id}
    FROM silver_orders WHERE is_quarantined
    UNION ALL
    SELECT 'order_items', order_item_key, datasource,
           MAP {'order_id': order_id, 'order_item_id': order_item_id, 'product_id': product_id,
                'quantity': if(quantity > 0, 'ok', '')}
    FROM silver_order_items WHERE is_quarantined
    UNION ALL
    SELECT 'product_categories', category_key, datasource,
           MAP {'category_id': category_id, 'category_name': category_name}
    FROM silver_product_categories WHERE is_quarantined
    UNION ALL
    SELECT 'product_reviews', review_id, datasource,
           MAP {'customer_id': customer_id, 'product_id': product_id,
                'rating': if(rating BETWEEN 1 AND 5, 'ok', ''), 'review_id': review_id}
    FROM silver_product_reviews WHERE is_quarantined
)
SELECT * EXCLUDE (checked),
       array_to_string(
           [e.key FOR e IN map_entries(checked) IF coalesce(trim(e.value, ' '), '') = ''], ','
       ) AS failed_columns
FROM cases
