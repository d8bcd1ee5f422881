-- cart size distribution
SELECT cast(coalesce(l.n, 0) AS BIGINT) AS lines, count(*) AS carts,
       cast(coalesce(sum(l.qty), 0) AS BIGINT) AS quantity,
       cast(sum(c.discounted_total) AS DECIMAL(22,2)) AS discounted_total
FROM raw_carts c
LEFT JOIN (SELECT cart_id, count(*) AS n, sum(quantity) AS qty FROM raw_cart_items GROUP BY cart_id) l
  ON c.cart_id = l.cart_id
GROUP BY 1
