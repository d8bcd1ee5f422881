-- mart product performance
SELECT * FROM mart_product_performance
