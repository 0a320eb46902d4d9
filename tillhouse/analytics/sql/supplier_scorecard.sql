WITH stocked AS (
    SELECT supplier_name, count(*) AS products, count(*) FILTER (stock_qty <= 0) AS out_of_stock
    FROM gold_dim_product
    GROUP BY ALL
), sold AS (
    SELECT supplier_name, sum(quantity) AS units, sum(line_total) AS revenue
    FROM gold_fact_orders JOIN gold_dim_product ON fk_product_key = product_key
    GROUP BY ALL
), rated AS (
    SELECT supplier_name, count(*) AS reviews, avg(rating) AS avg_rating
    FROM silver_product_reviews r
    JOIN gold_dim_product p ON r.product_id = p.src_product_id AND r.datasource = p.datasource
    WHERE NOT is_quarantined
    GROUP BY ALL
)
SELECT stocked.*, coalesce(units, 0)::BIGINT AS units,
       coalesce(revenue, 0)::DECIMAL(22, 2) AS revenue, coalesce(reviews, 0) AS reviews, avg_rating
FROM stocked LEFT JOIN sold USING (supplier_name) LEFT JOIN rated USING (supplier_name)
