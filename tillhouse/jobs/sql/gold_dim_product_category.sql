SELECT category_key, category_id AS src_category_id, category_name, parent_category, datasource
FROM silver_product_categories
WHERE NOT is_quarantined
