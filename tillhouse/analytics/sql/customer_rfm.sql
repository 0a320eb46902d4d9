SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INT AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER ())::INT AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER ())::INT AS m_score
FROM (
    SELECT customer_key, (DATE '2025-12-31' - max(full_date))::INT AS recency_days,
           count(DISTINCT order_key) AS frequency, sum(line_total)::DECIMAL(22, 2) AS monetary
    FROM dated_facts JOIN gold_dim_customer ON fk_customer_key = customer_key
    WHERE year <= 2025
    GROUP BY ALL
)
