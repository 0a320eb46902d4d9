-- Both stores' order headers under the common names.
SELECT concat_ws('-', order_id, datasource) AS order_key, *,
       coalesce(trim(order_id, ' '), '') = '' OR coalesce(trim(customer_id, ' '), '') = ''
           OR order_date IS NULL AS is_bad
FROM (
    SELECT *, 'store-a' AS datasource FROM a_orders
    UNION ALL
    SELECT *, 'store-b' FROM b_order_log
)
