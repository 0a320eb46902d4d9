WITH months AS (
    SELECT datasource, year, month_number, fiscal_year, sum(line_total)::DECIMAL(22, 2) AS revenue
    FROM dated_facts
    GROUP BY ALL
)
SELECT m.*,
       (SELECT sum(e.revenue)
        FROM months e
        WHERE e.datasource = m.datasource AND e.fiscal_year = m.fiscal_year
          AND (e.year, e.month_number) <= (m.year, m.month_number)
       )::DECIMAL(22, 2) AS fiscal_ytd_revenue,
       p.revenue AS prior_year_revenue,
       if(p.revenue > 0, (m.revenue - p.revenue)::DOUBLE / p.revenue::DOUBLE, NULL) AS growth
FROM months m
LEFT JOIN months p
  ON p.datasource = m.datasource AND p.year = m.year - 1 AND p.month_number = m.month_number
