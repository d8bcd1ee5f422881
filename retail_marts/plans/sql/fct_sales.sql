-- fct sales
SELECT * FROM fct_sales
