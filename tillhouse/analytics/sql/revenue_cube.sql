SELECT f.datasource, year, category, state_code, count(DISTINCT order_key) AS orders,
       sum(quantity)::BIGINT AS units, sum(line_total)::DECIMAL(22, 2) AS revenue
FROM dated_facts f
JOIN gold_dim_product ON fk_product_key = product_key
JOIN gold_dim_customer ON fk_customer_key = customer_key
GROUP BY CUBE (f.datasource, year, category, state_code)
HAVING count(*) > 0
