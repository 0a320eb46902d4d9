SELECT f.datasource, date_trunc('month', full_date)::DATE AS order_month,
       sum(line_total)::DECIMAL(22, 2) AS gross_revenue,
       sum(if(u.order_status ILIKE 'refunded', line_total, 0))::DECIMAL(22, 2) AS refunded_revenue,
       sum(if(u.order_status ILIKE 'voided', line_total, 0))::DECIMAL(22, 2) AS voided_revenue,
       sum(if(lower(u.order_status) IN ('refunded', 'voided'), 0, line_total))::DECIMAL(22, 2)
           AS net_revenue
FROM dated_facts f JOIN orders_upsert u USING (order_key)
GROUP BY ALL
