SELECT * EXCLUDE (sorted), sorted[(shipped + 1) // 2]::INT AS p50_days,
       sorted[(9 * shipped + 9) // 10]::INT AS p90_days
FROM (
    SELECT datasource, date_trunc('month', order_date)::DATE AS order_month,
           count(*) FILTER (ship_date >= order_date) AS shipped,
           count(*) FILTER (ship_date IS NULL) AS unshipped,
           count(*) FILTER (ship_date < order_date) AS invalid,
           avg(ship_date - order_date) FILTER (ship_date >= order_date) AS avg_days,
           list_sort(list(ship_date - order_date) FILTER (ship_date >= order_date)) AS sorted
    FROM orders_upsert
    WHERE NOT is_quarantined AND year(order_date) BETWEEN 2023 AND 2026
    GROUP BY ALL
)
