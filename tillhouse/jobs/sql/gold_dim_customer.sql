SELECT customer_key, customer_id AS src_customer_id, first_name, last_name, email, phone, address,
       city, state_code, zip_code, datasource
FROM silver_customers
WHERE is_current AND NOT is_quarantined
