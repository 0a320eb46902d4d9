-- The different products of each order.
SELECT DISTINCT datasource, order_key, fk_product_key AS product FROM gold_fact_orders
