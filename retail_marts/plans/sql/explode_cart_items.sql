-- explode cart items
SELECT load_id, seq, cart_id, cast(i AS INTEGER) AS line_number, line.id AS product_id, line.title AS title,
       try_cast(cast(line.price AS VARCHAR) AS DECIMAL(12,2)) AS price, try_cast(line.quantity AS INTEGER) AS quantity,
       try_cast(cast(line.total AS VARCHAR) AS DECIMAL(12,2)) AS total, try_cast(cast(line.discount_percentage AS VARCHAR) AS DECIMAL(5,2)) AS discount_percentage,
       try_cast(cast(line.discounted_total AS VARCHAR) AS DECIMAL(12,2)) AS discounted_total, line.thumbnail AS thumbnail
FROM (SELECT load_id, seq, id AS cart_id, i, products[i] AS line
      FROM (SELECT *, unnest(generate_series(1, len(products))) AS i
            FROM cart_feed WHERE products IS NOT NULL AND len(products) > 0))
