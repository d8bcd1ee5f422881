-- top customers
SELECT cast(row_number() OVER (ORDER BY discounted_revenue DESC NULLS LAST, user_id ASC NULLS LAST) AS INTEGER) AS rank,
       user_id, full_name, discounted_revenue, number_of_carts
FROM mart_customer_performance
ORDER BY discounted_revenue DESC NULLS LAST, user_id ASC NULLS LAST
LIMIT 10
