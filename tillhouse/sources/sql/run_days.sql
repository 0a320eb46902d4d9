-- The scheduled runs, each with the one before and the one after.
SELECT batch_date AS run_day,
       lag(batch_date, 1, DATE '1900-01-01') OVER (ORDER BY batch_date) AS previous_day,
       lead(batch_date) OVER (ORDER BY batch_date) AS next_day
FROM store_rows
WHERE batch_date IS NOT NULL
GROUP BY batch_date
