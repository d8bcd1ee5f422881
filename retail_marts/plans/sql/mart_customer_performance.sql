-- mart customer performance
SELECT * FROM mart_customer_performance
