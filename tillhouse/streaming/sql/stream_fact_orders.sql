SELECT * FROM gold_fact_orders
