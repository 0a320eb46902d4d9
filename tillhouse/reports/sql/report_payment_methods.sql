SELECT payment_method, orders,
       (sign(cents) * ((2 * abs(cents) + n) // (2 * n)) * 0.01)::DECIMAL(12, 2) AS avg_order_value
FROM (
    SELECT payment_method, count(DISTINCT order_key) AS orders, count(*) AS n,
           (sum(order_total_amount) * 100)::BIGINT AS cents
    FROM gold_fact_orders
    GROUP BY ALL
)
ORDER BY orders DESC, payment_method
