-- The row that each load offers for each product, numbered per key.
SELECT product_key, product_id, tidy[1] AS product_name, tidy[2] AS category,
       tidy[3] AS sub_category, price, stock_qty, supplier_name, created_date AS src_created_date,
       modified_date AS src_modified_date, datasource,
       coalesce(trim(product_id, ' '), '') = '' OR coalesce(tidy[1], '') = ''
           OR coalesce(price, 0) <= 0 AS is_quarantined,
       batch_date::TIMESTAMP AS inserted_date,
       row_number() OVER (PARTITION BY product_key ORDER BY batch_date) AS step,
       tidy || [price::VARCHAR, stock_qty::VARCHAR, supplier_name] AS tracked
FROM (
    SELECT *,
           [array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(t, ' ')), ' ')], ' ')
            FOR t IN [product_name, category, sub_category]] AS tidy
    FROM raw_products
    QUALIFY row_number() OVER (
        PARTITION BY product_key, batch_date
        ORDER BY modified_date DESC, product_name DESC, category DESC, sub_category DESC,
                 price DESC, stock_qty DESC, supplier_name DESC, created_date DESC
    ) = 1
)
