-- top products
SELECT cast(row_number() OVER (ORDER BY discounted_revenue DESC NULLS LAST, product_id ASC NULLS LAST) AS INTEGER) AS rank,
       product_id, product_title, category, discounted_revenue, total_quantity_sold
FROM mart_product_performance
ORDER BY discounted_revenue DESC NULLS LAST, product_id ASC NULLS LAST
LIMIT 10
