SELECT year, month_name, count(DISTINCT order_key) AS total_orders,
       sum(line_total)::DECIMAL(22, 2) AS total_revenue
FROM dated_facts
GROUP BY ALL
ORDER BY min(full_date)
