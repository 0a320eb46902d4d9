WITH active AS (
    SELECT datasource, cohort_month,
           date_diff('month', cohort_month, order_date)::INT AS months_since,
           count(DISTINCT fk_customer_key) AS active_customers
    FROM (
        SELECT *, date_trunc('month', min(order_date) OVER (PARTITION BY fk_customer_key))::DATE
                      AS cohort_month
        FROM silver_orders
        WHERE NOT is_quarantined AND year(order_date) BETWEEN 2023 AND 2026
    )
    GROUP BY ALL
)
SELECT a.*, z.active_customers AS cohort_size, a.active_customers / z.active_customers AS retention
FROM active a JOIN active z USING (datasource, cohort_month)
WHERE z.months_since = 0
