SELECT product_key, product_id AS src_product_id, product_name, category, sub_category, price,
       stock_qty, supplier_name, datasource
FROM silver_products
WHERE inserted_date <= TIMESTAMP '2025-08-15'
QUALIFY inserted_date = max(inserted_date) OVER (PARTITION BY product_key) AND NOT is_quarantined
