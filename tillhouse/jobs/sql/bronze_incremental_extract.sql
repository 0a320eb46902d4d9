SELECT *, 'store-a' AS datasource
FROM a_orders
WHERE modified_date >= (
    SELECT coalesce(max(batch_date), DATE '1900-01-01')
    FROM a_orders
    WHERE batch_date < (SELECT max(batch_date) FROM a_orders)
)
