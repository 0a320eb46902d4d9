WITH typed AS (
    SELECT *,
           if(regexp_full_match(rating, '\s*[+-]?\d+\s*'), try_cast(rating AS INT), NULL) AS stars,
           if(regexp_full_match(review_date, '\s*\d{4}-\d\d-\d\d\s*'),
              try_cast(review_date AS DATE), NULL) AS written
    FROM product_reviews
), per_load AS (
    SELECT *
    FROM typed
    QUALIFY row_number() OVER (
        PARTITION BY review_id, batch_date
        ORDER BY written DESC, product_id DESC, customer_id DESC, rating DESC, review_text DESC,
                 review_date DESC, datasource DESC
    ) = 1
)
SELECT review_id, product_id, customer_id, stars AS rating, review_text, written AS review_date,
       datasource,
       coalesce(trim(review_id, ' '), '') = '' OR coalesce(trim(product_id, ' '), '') = ''
           OR coalesce(trim(customer_id, ' '), '') = ''
           OR coalesce(stars, 0) NOT BETWEEN 1 AND 5 AS is_quarantined,
       batch_date::TIMESTAMP AS inserted_date, batch_date::TIMESTAMP AS modified_date,
       true AS is_current
FROM per_load
QUALIFY review_id IS NULL OR batch_date = min(batch_date) OVER (PARTITION BY review_id)
