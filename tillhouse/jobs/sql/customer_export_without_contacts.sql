SELECT cust_id AS customer_id, fname AS first_name, lname AS last_name, town AS city,
       region_code AS state_code, postal_code AS zip_code, create_dt AS created_date,
       update_dt AS modified_date, batch_date
FROM b_customer_info
