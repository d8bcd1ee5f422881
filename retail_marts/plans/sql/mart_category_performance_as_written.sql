-- mart category performance as written
SELECT * FROM mart_category_performance_aw
