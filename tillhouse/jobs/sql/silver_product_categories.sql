SELECT concat_ws('-', category_id, datasource) AS category_key, *,
       coalesce(trim(category_id, ' '), '') = ''
           OR coalesce(trim(category_name, ' '), '') = '' AS is_quarantined
FROM (
    SELECT *, 'store-a' AS datasource FROM a_product_categories
    UNION ALL
    SELECT *, 'store-b' FROM b_product_categories
)
