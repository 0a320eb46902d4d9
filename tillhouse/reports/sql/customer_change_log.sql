SELECT n.customer_key, n.inserted_date AS changed_at, column_name,
       to_json(o) ->> column_name AS old_value, to_json(n) ->> column_name AS new_value
FROM silver_customers o
JOIN silver_customers n
  ON n.customer_key = o.customer_key AND n.inserted_date = o.modified_date AND NOT o.is_current,
     unnest(['first_name', 'last_name', 'email', 'phone', 'address', 'city', 'state_code',
             'zip_code']) tracked(column_name)
WHERE old_value IS DISTINCT FROM new_value
