WITH facts AS (
    SELECT *, strptime(fk_date_key::VARCHAR, '%Y%m%d') AS ordered FROM gold_fact_orders
), product_spans AS (
    SELECT *, if(row_number() OVER (PARTITION BY product_key ORDER BY inserted_date) = 1,
                 TIMESTAMP '0001-01-01', inserted_date) AS since
    FROM silver_products
), customer_spans AS (
    SELECT *, if(row_number() OVER (PARTITION BY customer_key ORDER BY inserted_date) = 1,
                 TIMESTAMP '0001-01-01', inserted_date) AS since
    FROM silver_customers
)
SELECT order_item_key, fk_product_key, fk_customer_key, ordered::DATE AS order_date, line_total,
       p.inserted_date::DATE AS product_version, price AS list_price, category,
       c.inserted_date::DATE AS customer_version, state_code
FROM facts
ASOF LEFT JOIN product_spans p ON fk_product_key = product_key AND ordered >= p.since
ASOF LEFT JOIN customer_spans c ON fk_customer_key = customer_key AND ordered >= c.since
