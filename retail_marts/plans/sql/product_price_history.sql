, offers AS (
    SELECT id AS product_id, load_id,
           cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
           cast(cast(discount_percentage AS VARCHAR) AS DECIMAL(5,2)) AS discount_percentage
    FROM (SELECT *, row_number() OVER (PARTITION BY id, load_id ORDER BY seq DESC, fetched_at DESC) AS latest FROM ranked_products)
    WHERE latest = 1
),
compared AS (
    SELECT *, row_number() OVER w = 1
              OR price IS DISTINCT FROM lag(price) OVER w
              OR discount_percentage IS DISTINCT FROM lag(discount_percentage) OVER w AS starts
    FROM offers WINDOW w AS (PARTITION BY product_id ORDER BY load_id)
)
SELECT product_id, load_id AS from_load, price, discount_percentage,
       lead(load_id) OVER (PARTITION BY product_id ORDER BY load_id) AS to_load
FROM compared WHERE starts
