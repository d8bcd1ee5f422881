-- fct sales as written
SELECT * FROM fct_sales_aw
