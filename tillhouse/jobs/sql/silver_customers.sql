WITH RECURSIVE walk AS (
    SELECT customer_key, step, step AS kept, tracked FROM customer_loads WHERE step = 1
    UNION ALL
    SELECT customer_key, step, if(differs, step, kept), if(differs, offered, held)
    FROM (
        SELECT n.customer_key, n.step, w.kept, n.tracked AS offered, w.tracked AS held,
               list_bool_or([p[1] <> p[2] FOR p IN list_zip(n.tracked, w.tracked)]) AS differs
        FROM walk w JOIN customer_loads n ON n.customer_key = w.customer_key AND n.step = w.step + 1
    )
)
SELECT l.* EXCLUDE (step, tracked),
       coalesce(lead(inserted_date) OVER versions, inserted_date) AS modified_date,
       lead(inserted_date) OVER versions IS NULL AS is_current
FROM customer_loads l SEMI JOIN walk w ON w.customer_key = l.customer_key AND w.kept = l.step
WINDOW versions AS (PARTITION BY l.customer_key ORDER BY inserted_date)
