SELECT order_key, total_amount, count(line_total) AS line_count,
       coalesce(sum(line_total), 0)::DECIMAL(22, 2) AS lines_total,
       (total_amount - lines_total)::DECIMAL(22, 2) AS difference
FROM silver_orders o
LEFT JOIN silver_order_items i ON fk_order_key = order_key AND NOT i.is_quarantined
WHERE NOT o.is_quarantined
GROUP BY order_key, total_amount
HAVING difference <> 0
