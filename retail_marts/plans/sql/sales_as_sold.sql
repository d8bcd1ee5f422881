-- sales as sold
, sold_lines AS (
    SELECT l.cart_id, cast(l.line_number AS INTEGER) AS line_number, l.load_id, l.line.id AS product_id, u.user_id
    FROM landed_lines l JOIN raw_carts c USING (cart_id) LEFT JOIN raw_users u ON c.user_id = u.user_id
    QUALIFY row_number() OVER (PARTITION BY l.cart_id, l.line_number ORDER BY l.load_id DESC, l.seq DESC, l.fetched_at DESC) = 1
),
product_then AS (
    SELECT a.product_id, a.load_id, category, brand, cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) AS list_price
    FROM (SELECT DISTINCT product_id, load_id FROM sold_lines) a JOIN ranked_products p ON p.id = a.product_id
    QUALIFY row_number() OVER (PARTITION BY a.product_id, a.load_id
                               ORDER BY p.load_id <= a.load_id DESC, CASE WHEN p.load_id > a.load_id THEN p.load_id END,
                                        p.load_id DESC, p.seq DESC, p.fetched_at DESC) = 1
),
user_then AS (
    SELECT a.user_id, a.load_id, f.address.city AS user_city, f.address.country AS user_country
    FROM (SELECT DISTINCT user_id, load_id FROM sold_lines) a JOIN user_feed f ON f.id = a.user_id
    JOIN accepted_envelopes e ON e.envelope_id = f.envelope_id JOIN user_manifests m ON m.envelope_id = f.envelope_id
    QUALIFY row_number() OVER (PARTITION BY a.user_id, a.load_id
                               ORDER BY m.load_id <= a.load_id DESC, CASE WHEN m.load_id > a.load_id THEN m.load_id END,
                                        e.extracted_at DESC, f.envelope_id DESC, f.seq DESC) = 1
)
SELECT s.cart_id, s.line_number, s.load_id, s.product_id, p.category, p.brand, p.list_price, r.price, r.quantity,
       r.discounted_total, s.user_id, u.user_city, u.user_country
FROM sold_lines s JOIN raw_cart_items r ON r.cart_id = s.cart_id AND r.line_number = s.line_number
LEFT JOIN product_then p ON p.product_id = s.product_id AND p.load_id = s.load_id
LEFT JOIN user_then u ON u.user_id = s.user_id AND u.load_id = s.load_id
