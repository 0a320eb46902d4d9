-- Both stores' customer rows under the common names.
SELECT concat_ws('-', customer_id, datasource) AS customer_key, *
FROM (
    SELECT *, 'store-a' AS datasource FROM a_customers
    UNION ALL
    SELECT *, 'store-b' FROM b_customer_info
)
