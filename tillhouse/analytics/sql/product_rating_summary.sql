SELECT product_key, product_name, category, count(rating) AS reviews,
       count(*) FILTER (rating IN (1, 2)) AS low_reviews, avg(rating) AS avg_rating,
       max(review_date) AS last_review_date
FROM gold_dim_product p
LEFT JOIN silver_product_reviews r
  ON r.product_id = src_product_id AND r.datasource = p.datasource AND NOT is_quarantined
GROUP BY ALL
