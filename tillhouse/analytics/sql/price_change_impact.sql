WITH changes AS (
    SELECT product_key, inserted_date::DATE AS loaded_on, src_modified_date AS changed_on,
           lag(price) OVER (PARTITION BY product_key ORDER BY src_modified_date, inserted_date)
               AS old_price,
           price AS new_price
    FROM silver_products
    WHERE NOT is_quarantined
    QUALIFY old_price <> new_price
), sold AS (
    SELECT fk_product_key AS product_key, strptime(fk_date_key::VARCHAR, '%Y%m%d')::DATE AS day,
           sum(quantity) AS units
    FROM gold_fact_orders
    GROUP BY ALL
), window_days AS (
    SELECT *, changed_on + unnest(range(-28, 28))::INTEGER AS day FROM changes
), judged_days AS (
    SELECT *, day BETWEEN (SELECT min(src_insert_date) FROM silver_orders)
                      AND (SELECT max(inserted_date)::DATE FROM silver_orders) AS is_observed
    FROM window_days LEFT JOIN sold USING (product_key, day)
)
SELECT product_key, loaded_on, changed_on, old_price, new_price,
       coalesce(sum(units) FILTER (is_observed AND day < changed_on), 0)::BIGINT AS units_before,
       coalesce(sum(units) FILTER (is_observed AND day >= changed_on), 0)::BIGINT AS units_after,
       (count(*) FILTER (is_observed AND day < changed_on))::INTEGER AS days_before,
       (count(*) FILTER (is_observed AND day >= changed_on))::INTEGER AS days_after
FROM judged_days
GROUP BY ALL
