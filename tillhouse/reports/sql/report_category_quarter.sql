SELECT category, year, fiscal_quarter, sum(line_total)::DECIMAL(22, 2) AS revenue
FROM dated_facts JOIN gold_dim_product ON fk_product_key = product_key
GROUP BY ALL
ORDER BY year, fiscal_quarter, category
