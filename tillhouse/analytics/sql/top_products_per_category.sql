SELECT category, year,
       (row_number() OVER (PARTITION BY category, year ORDER BY revenue DESC, product_key))::INT
           AS revenue_rank,
       product_key, product_name, revenue
FROM (
    SELECT category, year, product_key, product_name, sum(line_total)::DECIMAL(22, 2) AS revenue
    FROM dated_facts JOIN gold_dim_product ON fk_product_key = product_key
    GROUP BY ALL
)
QUALIFY revenue_rank <= 5
