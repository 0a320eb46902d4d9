WITH RECURSIVE walk AS (
    SELECT product_key, step, step AS kept, tracked FROM product_loads WHERE step = 1
    UNION ALL
    SELECT product_key, step, if(differs, step, kept), if(differs, offered, held)
    FROM (
        SELECT n.product_key, n.step, w.kept, n.tracked AS offered, w.tracked AS held,
               list_bool_or([p[1] <> p[2] FOR p IN list_zip(n.tracked, w.tracked)]) AS differs
        FROM walk w JOIN product_loads n ON n.product_key = w.product_key AND n.step = w.step + 1
    )
)
SELECT l.* EXCLUDE (step, tracked),
       coalesce(lead(inserted_date) OVER versions, inserted_date) AS modified_date,
       lead(inserted_date) OVER versions IS NULL AS is_current
FROM product_loads l SEMI JOIN walk w ON w.product_key = l.product_key AND w.kept = l.step
WINDOW versions AS (PARTITION BY l.product_key ORDER BY inserted_date)
