SELECT 'is_quarantined' AS flag, is_quarantined AS flag_value, count(*) AS cnt
FROM silver_customers
GROUP BY ALL
UNION ALL
SELECT 'is_current', is_current, count(*) FROM silver_customers GROUP BY ALL
