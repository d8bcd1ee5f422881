-- mart customer performance as written
SELECT * FROM mart_customer_performance_aw
