WITH homes AS (
    SELECT product_key, min(category_key) AS home
    FROM gold_dim_product p
    JOIN gold_dim_product_category c
      ON c.datasource = p.datasource
     AND lower(trim(category_name, ' ')) = lower(trim(sub_category, ' '))
    GROUP BY ALL
)
SELECT c.category_key, category_name,
       coalesce(sum(line_total) FILTER (home = c.category_key), 0)::DECIMAL(22, 2) AS own_revenue,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS subtree_revenue
FROM gold_dim_product_category c
JOIN category_walks w ON w.above = c.category_key
LEFT JOIN homes ON home = w.category_key
LEFT JOIN gold_fact_orders ON fk_product_key = product_key
GROUP BY c.category_key, category_name
