WITH RECURSIVE contacts AS (
    SELECT *
    FROM (
        SELECT customer_key,
               unnest(['e' || lower(trim(email, ' ')),
                       'p' || nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
        FROM gold_dim_customer
    )
    QUALIFY count(*) OVER (PARTITION BY contact) <= 10
), reach AS (
    SELECT customer_key, customer_key AS member FROM gold_dim_customer
    UNION
    SELECT r.customer_key, b.customer_key
    FROM reach r JOIN contacts a ON a.customer_key = r.member JOIN contacts b USING (contact)
)
SELECT customer_key, min(member) AS group_key, count(*) AS group_size FROM reach GROUP BY ALL
