-- flatten products
SELECT load_id, seq, id AS product_id, title, description, category,
       try_cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) AS price, try_cast(cast(discount_percentage AS VARCHAR) AS DECIMAL(5,2)) AS discount_percentage,
       try_cast(cast(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating, try_cast(stock AS INTEGER) AS stock, brand, sku,
       try_cast(try_cast(cast(weight AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) AS weight,
       to_json(struct_pack(id := id, title := title, description := description, category := category,
                           price := price, discount_percentage := discount_percentage, rating := rating,
                           stock := stock, brand := brand, sku := sku, weight := weight, tags := tags,
                           dimensions := dimensions, availability_status := availability_status,
                           thumbnail := thumbnail)) AS raw_json
FROM product_feed
