SELECT product_key, product_id AS src_product_id, product_name, category, sub_category, price,
       stock_qty, supplier_name, datasource
FROM silver_products
WHERE is_current AND NOT is_quarantined
