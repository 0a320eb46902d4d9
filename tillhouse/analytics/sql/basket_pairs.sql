WITH singles AS (SELECT product, count(*) AS n FROM basket_members GROUP BY ALL),
     stores AS (SELECT datasource, count(DISTINCT order_key) AS n FROM basket_members GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.n AS orders_a, b.n AS orders_b,
       pair_orders / a.n AS confidence, pair_orders * s.n / (a.n * b.n) AS lift
FROM joint_purchases
JOIN singles a ON a.product = product_a
JOIN singles b ON b.product = product_b
JOIN stores s USING (datasource)
WHERE product_a < product_b AND pair_orders >= 3
