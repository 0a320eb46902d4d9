-- The facts that fall within the calendar, with their day's attributes.
SELECT * FROM gold_fact_orders JOIN gold_dim_date ON fk_date_key = date_key
