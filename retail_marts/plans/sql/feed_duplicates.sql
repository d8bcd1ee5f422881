-- feed duplicates
SELECT 'product_feed' AS feed, load_id AS unit_id, id AS record_id, count(*) AS copies,
       count(DISTINCT to_json(struct_pack(title := title, description := description, category := category,
           price := price, discount_percentage := discount_percentage, rating := rating, stock := stock,
           brand := brand, sku := sku, weight := weight, tags := tags, dimensions := dimensions,
           availability_status := availability_status, thumbnail := thumbnail))) AS versions
FROM product_feed GROUP BY load_id, id HAVING count(*) > 1
UNION ALL
SELECT 'cart_feed', load_id, id, count(*),
       count(DISTINCT to_json(struct_pack(user_id := user_id, total := total, discounted_total := discounted_total,
           total_products := total_products, total_quantity := total_quantity, products := products)))
FROM cart_feed GROUP BY load_id, id HAVING count(*) > 1
UNION ALL
SELECT 'user_feed', envelope_id, id, count(*),
       count(DISTINCT to_json(struct_pack(first_name := first_name, last_name := last_name,
           maiden_name := maiden_name, age := age, gender := gender, email := email, phone := phone,
           username := username, password := password, birth_date := birth_date, image := image,
           address := address, company := company, role := role)))
FROM user_feed GROUP BY envelope_id, id HAVING count(*) > 1
