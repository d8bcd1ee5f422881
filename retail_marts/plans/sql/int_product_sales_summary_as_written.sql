-- int product sales summary as written
SELECT * FROM int_product_sales_summary_aw
