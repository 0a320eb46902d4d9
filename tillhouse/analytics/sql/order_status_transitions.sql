WITH steps AS (
    SELECT datasource, order_id, order_status, min(modified_date) AS reached,
           row_number() OVER (PARTITION BY datasource, order_id ORDER BY reached, order_status) AS n
    FROM raw_orders
    WHERE trim(order_id, ' ') <> ''
    GROUP BY datasource, order_id, order_status
)
SELECT datasource, a.order_status AS from_status, b.order_status AS to_status, count(*) AS orders,
       avg(b.reached - a.reached) AS avg_days
FROM steps a JOIN steps b USING (datasource, order_id)
WHERE b.n = a.n + 1
GROUP BY ALL
