-- Every step up from every category, until the chain ends or would repeat itself.
WITH RECURSIVE walks AS (
    SELECT category_key, category_key AS above, parent_category || '-' || datasource AS parent,
           [category_key] AS seen, category_name AS path
    FROM gold_dim_product_category
    UNION ALL
    SELECT w.category_key, c.category_key, c.parent_category || '-' || c.datasource,
           list_append(w.seen, c.category_key), c.category_name || ' > ' || w.path
    FROM walks w JOIN gold_dim_product_category c ON c.category_key = w.parent
    WHERE NOT list_contains(w.seen, w.parent)
)
SELECT * FROM walks
