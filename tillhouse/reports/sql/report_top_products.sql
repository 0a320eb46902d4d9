SELECT product_name, category, sum(quantity)::BIGINT AS qty_sold,
       sum(line_total)::DECIMAL(22, 2) AS revenue
FROM gold_fact_orders JOIN gold_dim_product ON fk_product_key = product_key
GROUP BY ALL
ORDER BY revenue DESC, product_name, category
LIMIT 10
