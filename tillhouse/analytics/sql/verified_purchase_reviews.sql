SELECT review_id, rating, max(order_date) IS NOT NULL AS is_verified,
       max(order_date) AS purchase_date, (review_date - max(order_date))::INT AS days_since_purchase
FROM silver_product_reviews r
LEFT JOIN (
    SELECT DISTINCT o.datasource, customer_id, product_id, order_date
    FROM silver_order_items i JOIN silver_orders o ON fk_order_key = order_key
    WHERE NOT i.is_quarantined AND NOT o.is_quarantined
) p ON p.datasource = r.datasource AND p.customer_id = r.customer_id
   AND p.product_id = r.product_id AND order_date <= review_date
WHERE NOT is_quarantined
GROUP BY review_id, rating, review_date
