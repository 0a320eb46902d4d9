SELECT d::DATE AS full_date, strftime(d, '%Y%m%d')::INT AS date_key,
       (dayofweek(d) + 1)::INT AS day_of_week, dayname(d) AS day_name,
       month(d)::INT AS month_number, monthname(d) AS month_name, quarter(d)::INT AS quarter,
       year(d)::INT AS year, isodow(d) >= 6 AS is_weekend, 'FQ' || quarter(d) AS fiscal_quarter,
       year(d + INTERVAL 9 MONTH)::INT AS fiscal_year
FROM generate_series(DATE '2023-01-01', DATE '2026-12-31', INTERVAL 1 DAY) days(d)
