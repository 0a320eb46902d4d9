WITH RECURSIVE nodes AS (
    SELECT product_a AS product_key, datasource, count(*) AS neighbours,
           sum(pair_orders) AS weight, count(*) OVER (PARTITION BY datasource) AS n
    FROM joint_purchases
    GROUP BY product_a, datasource
), scores AS (
    SELECT product_key, 0 AS iteration, 1 / n AS score FROM nodes
    UNION ALL
    SELECT product_b, iteration + 1, 0.15::DOUBLE / n + 0.85 * sum(score * pair_orders / weight)
    FROM scores JOIN nodes USING (product_key) JOIN joint_purchases ON product_a = product_key
    WHERE iteration < 10
    GROUP BY product_b, iteration, n
)
SELECT product_key, datasource, neighbours, score
FROM nodes JOIN scores USING (product_key)
WHERE iteration = 10
