-- mart category performance
SELECT * FROM mart_category_performance
