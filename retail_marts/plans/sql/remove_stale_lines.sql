-- remove stale lines
, newest_carts AS (
    SELECT id AS cart_id, coalesce(len(products), 0) AS held FROM accepted_carts
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY load_id DESC, seq DESC, fetched_at DESC) = 1
)
SELECT cart_id, line_number, product_id, quantity, total, discounted_total, ingested_at
FROM raw_cart_items JOIN newest_carts USING (cart_id) WHERE line_number > held
