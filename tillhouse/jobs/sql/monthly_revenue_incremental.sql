SELECT batch_date AS as_of_date, year(order_date)::INT AS year,
       month(order_date)::INT AS month_number, count(DISTINCT o.order_key) AS total_orders,
       sum(line_total)::DECIMAL(22, 2) AS total_revenue
FROM silver_order_items i
JOIN silver_orders o ON i.fk_order_key = o.order_key
JOIN (SELECT batch_date FROM raw_orders UNION SELECT batch_date FROM raw_order_items)
  ON batch_date >= greatest(i.inserted_date, o.inserted_date)
WHERE NOT i.is_quarantined AND NOT o.is_quarantined AND year(order_date) BETWEEN 2023 AND 2026
GROUP BY ALL
