SELECT order_item_key, quantity, unit_price, discount, line_total,
       round(quantity::DECIMAL(20, 0) * unit_price * (1 - coalesce(discount, 0)), 2)::DECIMAL(22, 2)
           AS expected_total
FROM silver_order_items
WHERE NOT is_quarantined AND abs(line_total - expected_total) > 0.01
