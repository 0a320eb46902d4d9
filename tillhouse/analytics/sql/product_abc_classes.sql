SELECT product_key, datasource, revenue,
       if(revenue > 0, sum(revenue) OVER best_first, NULL)::DECIMAL(22, 2) AS cumulative_revenue,
       CASE WHEN (cumulative_revenue - revenue) * 100 < 80 * store_total THEN 'A'
            WHEN (cumulative_revenue - revenue) * 100 < 95 * store_total THEN 'B'
            ELSE 'C' END AS abc_class
FROM (
    SELECT *, sum(revenue) FILTER (revenue > 0) OVER (PARTITION BY datasource) AS store_total
    FROM (
        SELECT product_key, p.datasource, coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue
        FROM gold_dim_product p LEFT JOIN gold_fact_orders ON fk_product_key = product_key
        GROUP BY ALL
    )
)
WINDOW best_first AS (PARTITION BY datasource ORDER BY revenue DESC, product_key)
