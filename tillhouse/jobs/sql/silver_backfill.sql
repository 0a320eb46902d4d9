SELECT * FROM silver_layer_run
