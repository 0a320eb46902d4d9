SELECT datasource, year, sum(line_total)::DECIMAL(22, 2) AS revenue
FROM dated_facts
GROUP BY ALL
ORDER BY year, datasource
