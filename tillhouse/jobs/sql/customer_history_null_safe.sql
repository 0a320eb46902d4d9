-- With nulls compared like values, a row is a change exactly if it differs from the row before.
SELECT * EXCLUDE (step, tracked),
       coalesce(lead(inserted_date) OVER versions, inserted_date) AS modified_date,
       lead(inserted_date) OVER versions IS NULL AS is_current
FROM (
    SELECT *
    FROM customer_loads
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_key ORDER BY step)
)
WINDOW versions AS (PARTITION BY customer_key ORDER BY inserted_date)
