SELECT * EXCLUDE (loaded), min(loaded) OVER (PARTITION BY order_key) AS inserted_date,
       loaded AS modified_date, true AS is_current
FROM order_loads
QUALIFY row_number() OVER (PARTITION BY order_key ORDER BY src_modified_date DESC, loaded DESC) = 1
