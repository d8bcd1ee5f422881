-- customer cohorts
, known_carts AS (
    SELECT *, cast(date_trunc('month', ingested_at) AS DATE) AS spend_month,
           cast(date_trunc('month', min(ingested_at) OVER (PARTITION BY user_id)) AS DATE) AS cohort_month
    FROM raw_carts WHERE user_id IN (SELECT user_id FROM raw_users)
)
SELECT cohort_month, spend_month,
       (SELECT count(DISTINCT user_id) FROM known_carts c WHERE c.cohort_month = k.cohort_month) AS cohort_customers,
       count(DISTINCT user_id) AS active_customers, count(*) AS carts, sum(discounted_total) AS discounted_revenue
FROM known_carts k GROUP BY cohort_month, spend_month
