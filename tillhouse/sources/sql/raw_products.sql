-- Both stores' product rows under the common names.
SELECT concat_ws('-', product_id, datasource) AS product_key, *
FROM (
    SELECT *, 'store-a' AS datasource FROM a_products
    UNION ALL
    SELECT *, 'store-b' FROM b_product_catalog
)
