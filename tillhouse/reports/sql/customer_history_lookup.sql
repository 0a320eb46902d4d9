SELECT customer_key, city, is_current, inserted_date, modified_date
FROM silver_customers
WHERE starts_with(customer_key, 'C000000')
ORDER BY inserted_date, customer_key
