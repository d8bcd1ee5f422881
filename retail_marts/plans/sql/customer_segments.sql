-- customer segments
, buyers AS (
    SELECT user_id, max(ingested_at) AS last_cart_at, count(*) AS carts, sum(discounted_total) AS discounted_revenue
    FROM raw_carts WHERE user_id IN (SELECT user_id FROM raw_users) GROUP BY user_id
)
SELECT *,
       1 + 5 * (rank() OVER (ORDER BY last_cart_at) - 1) // count(*) OVER () AS recency_score,
       1 + 5 * (rank() OVER (ORDER BY carts) - 1) // count(*) OVER () AS frequency_score,
       1 + 5 * (rank() OVER (ORDER BY discounted_revenue NULLS FIRST) - 1) // count(*) OVER () AS value_score
FROM buyers
