-- reconcile carts
SELECT coalesce(h.cart_id, l.cart_id) AS cart_id, h.total_products,
       coalesce(l.line_count, 0) AS line_count, h.total_quantity, coalesce(l.line_quantity, 0) AS line_quantity,
       h.total, coalesce(l.line_total, 0) AS line_total, h.discounted_total,
       coalesce(l.line_discounted_total, 0) AS line_discounted_total
FROM raw_carts h
FULL OUTER JOIN (SELECT cart_id, count(*) AS line_count, cast(coalesce(sum(quantity), 0) AS BIGINT) AS line_quantity,
                        cast(coalesce(sum(total), 0) AS DECIMAL(22,2)) AS line_total,
                        cast(coalesce(sum(discounted_total), 0) AS DECIMAL(22,2)) AS line_discounted_total
                 FROM raw_cart_items GROUP BY cart_id) l
  ON h.cart_id = l.cart_id
WHERE h.total_products IS DISTINCT FROM coalesce(l.line_count, 0)
   OR h.total_quantity IS DISTINCT FROM coalesce(l.line_quantity, 0)
   OR h.total IS DISTINCT FROM coalesce(l.line_total, 0)
   OR h.discounted_total IS DISTINCT FROM coalesce(l.line_discounted_total, 0)
