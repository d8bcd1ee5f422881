-- category revenue share
SELECT category, discounted_revenue,
       CASE WHEN (SELECT sum(discounted_revenue) FROM mart_category_performance) <> 0
            THEN cast(discounted_revenue AS DOUBLE) / cast((SELECT sum(discounted_revenue) FROM mart_category_performance) AS DOUBLE)
       END AS revenue_share
FROM mart_category_performance
