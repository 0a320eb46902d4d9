SELECT product_key, supplier_name, stock_qty, coalesce(sum(quantity), 0)::BIGINT AS units_90d,
       greatest(stock_qty, 0)::DOUBLE * 90 / sum(quantity) AS days_of_cover
FROM gold_dim_product
LEFT JOIN gold_fact_orders
  ON fk_product_key = product_key AND fk_date_key BETWEEN 20251003 AND 20251231
GROUP BY product_key, supplier_name, stock_qty
