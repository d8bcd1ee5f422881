-- int product sales summary
SELECT * FROM int_product_sales_summary
