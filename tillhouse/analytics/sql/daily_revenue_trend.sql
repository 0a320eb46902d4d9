SELECT *, (sum(revenue) OVER (days RANGE INTERVAL 6 DAY PRECEDING))::DECIMAL(22, 2) AS revenue_7d,
       (sum(revenue) OVER (days RANGE INTERVAL 27 DAY PRECEDING))::DECIMAL(22, 2) AS revenue_28d
FROM (
    SELECT datasource, full_date, count(DISTINCT order_key) AS orders,
           coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS revenue
    FROM (SELECT unnest(['store-a', 'store-b']) AS datasource, full_date FROM gold_dim_date)
    LEFT JOIN dated_facts USING (datasource, full_date)
    GROUP BY ALL
)
WINDOW days AS (PARTITION BY datasource ORDER BY full_date)
