SELECT datasource, category, n AS line_count, xy / nullif(xx, 0) AS slope,
       (sum_y - slope * sum_x) / n AS intercept, xy * xy / nullif(xx * yy, 0) AS r_squared
FROM (
    SELECT p.datasource, category, count(*) AS n, sum(x)::DOUBLE AS sum_x, sum(y)::DOUBLE AS sum_y,
           (n * sum(x * x) - sum(x) * sum(x))::DOUBLE AS xx,
           (n * sum(x * y) - sum(x) * sum(y))::DOUBLE AS xy,
           (n * sum(y * y) - sum(y) * sum(y))::DOUBLE AS yy
    FROM (SELECT *, coalesce(discount, 0) AS x, quantity::BIGINT AS y FROM gold_fact_orders)
    JOIN gold_dim_product p ON fk_product_key = product_key
    WHERE x >= 0 AND x < 1
    GROUP BY p.datasource, category
)
