-- mart product performance as written
SELECT * FROM mart_product_performance_aw
