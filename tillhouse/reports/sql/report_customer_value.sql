SELECT customer_key, first_name || ' ' || last_name AS name, state_code,
       count(DISTINCT order_key) AS orders, sum(line_total)::DECIMAL(22, 2) AS clv
FROM gold_fact_orders JOIN gold_dim_customer ON fk_customer_key = customer_key
GROUP BY ALL
ORDER BY clv DESC, customer_key
LIMIT 20
