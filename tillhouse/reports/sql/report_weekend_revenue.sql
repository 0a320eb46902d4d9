SELECT if(is_weekend, 'Weekend', 'Weekday') AS day_type, count(DISTINCT order_key) AS orders,
       sum(line_total)::DECIMAL(22, 2) AS revenue
FROM dated_facts
GROUP BY ALL
