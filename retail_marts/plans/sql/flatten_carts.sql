-- flatten carts
SELECT load_id, seq, id AS cart_id, user_id, try_cast(cast(total AS VARCHAR) AS DECIMAL(12,2)) AS total,
       try_cast(cast(discounted_total AS VARCHAR) AS DECIMAL(12,2)) AS discounted_total, try_cast(total_products AS INTEGER) AS total_products,
       try_cast(total_quantity AS INTEGER) AS total_quantity,
       to_json(struct_pack(id := id, user_id := user_id, total := total, discounted_total := discounted_total,
                           total_products := total_products, total_quantity := total_quantity,
                           products := products)) AS raw_json
FROM cart_feed
