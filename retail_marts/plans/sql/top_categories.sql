-- top categories
SELECT cast(row_number() OVER (ORDER BY discounted_revenue DESC NULLS LAST, category ASC NULLS LAST) AS INTEGER) AS rank,
       category, discounted_revenue, total_quantity_sold, number_of_cart_lines
FROM mart_category_performance
ORDER BY discounted_revenue DESC NULLS LAST, category ASC NULLS LAST
LIMIT 10
