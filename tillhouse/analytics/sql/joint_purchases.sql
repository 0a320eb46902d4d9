-- For every two different products, in both directions, the orders that hold both.
SELECT a.datasource, a.product AS product_a, b.product AS product_b, count(*) AS pair_orders
FROM basket_members a JOIN basket_members b ON a.order_key = b.order_key AND a.product <> b.product
GROUP BY ALL
