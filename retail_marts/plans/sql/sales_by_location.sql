-- sales by location
SELECT user_country, user_city, count(*) AS lines, count(DISTINCT cart_id) AS carts,
       count(DISTINCT user_id) AS customers, cast(sum(quantity) AS BIGINT) AS total_quantity,
       cast(sum(item_total) AS DECIMAL(22,2)) AS gross_revenue,
       cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue
FROM fct_sales GROUP BY user_country, user_city
