SELECT * EXCLUDE (loaded), loaded AS inserted_date, loaded AS modified_date, true AS is_current
FROM order_loads
QUALIFY loaded = min(loaded) OVER (PARTITION BY order_key)
