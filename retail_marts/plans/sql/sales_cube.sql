-- sales cube
, dated_sales AS (SELECT *, cast(date_trunc('month', ingested_at) AS DATE) AS month, user_country AS country FROM fct_sales)
SELECT grouping(month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(country) = 0 AS by_country,
       month, category, country, count(*) AS lines, count(DISTINCT cart_id) AS carts, count(DISTINCT user_id) AS customers,
       count(DISTINCT product_id) AS products, sum(quantity) AS total_quantity, sum(item_total) AS gross_revenue,
       sum(discounted_total) AS discounted_revenue
FROM dated_sales GROUP BY CUBE (month, category, country) HAVING count(*) > 0
