-- The row that each load offers for each customer, numbered per key.
SELECT customer_key, customer_id, tidy[1] AS first_name, tidy[2] AS last_name, email, phone,
       address, tidy[3] AS city, state_code, zip_code, created_date AS src_created_date,
       modified_date AS src_modified_date, datasource,
       coalesce(trim(customer_id, ' '), '') = '' OR coalesce(trim(email, ' '), '') = ''
           OR coalesce(tidy[1], '') = '' AS is_quarantined,
       batch_date::TIMESTAMP AS inserted_date,
       row_number() OVER (PARTITION BY customer_key ORDER BY batch_date) AS step,
       tidy || [email, phone, address, state_code, zip_code] AS tracked
FROM (
    SELECT *,
           [array_to_string([upper(w[1]) || w[2:] FOR w IN split(lower(trim(t, ' ')), ' ')], ' ')
            FOR t IN [first_name, last_name, city]] AS tidy
    FROM raw_customers
    QUALIFY row_number() OVER (
        PARTITION BY customer_key, batch_date
        ORDER BY modified_date DESC, first_name DESC, last_name DESC, email DESC, phone DESC,
                 address DESC, city DESC, state_code DESC, zip_code DESC, created_date DESC
    ) = 1
)
