-- The four raw tables, computed straight from the landed feeds.
-- A load (load_id, or envelope for customers) with any record that breaks a
-- raw-table rule is rejected whole; per key the highest-ranked record of the
-- accepted loads is kept. Money is rounded half away from zero from the
-- number's shortest decimal text.
bad_product_loads AS (
    SELECT DISTINCT load_id FROM product_feed
    WHERE id IS NULL
       OR length(title) > 255 OR length(category) > 255 OR length(brand) > 255 OR length(sku) > 255
       OR (price IS NOT NULL AND try_cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) IS NULL)
       OR (discount_percentage IS NOT NULL AND try_cast(cast(discount_percentage AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
       OR (rating IS NOT NULL AND try_cast(cast(rating AS VARCHAR) AS DECIMAL(3,2)) IS NULL)
       OR (stock IS NOT NULL AND try_cast(stock AS INTEGER) IS NULL)
       OR (weight IS NOT NULL AND try_cast(try_cast(cast(weight AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) IS NULL)
),
ranked_products AS (
    SELECT p.*,
           row_number() OVER (PARTITION BY id ORDER BY load_id DESC, seq DESC, fetched_at DESC) AS rn,
           row_number() OVER (PARTITION BY id ORDER BY load_id, seq, fetched_at) AS first_rn
    FROM product_feed p
    WHERE load_id NOT IN (SELECT load_id FROM bad_product_loads)
),
first_seen_products AS (
    SELECT id, fetched_at AS ingested_at FROM ranked_products WHERE first_rn = 1
),
raw_products AS (
    SELECT r.id AS product_id, title, description, category,
           cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) AS price,
           cast(cast(discount_percentage AS VARCHAR) AS DECIMAL(5,2)) AS discount_percentage,
           cast(cast(rating AS VARCHAR) AS DECIMAL(3,2)) AS rating,
           cast(stock AS INTEGER) AS stock, brand, sku,
           cast(cast(cast(weight AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) AS weight,
           to_json(struct_pack(id := r.id, title := title, description := description, category := category,
                               price := price, discount_percentage := discount_percentage, rating := rating,
                               stock := stock, brand := brand, sku := sku, weight := weight, tags := tags,
                               dimensions := dimensions, availability_status := availability_status,
                               thumbnail := thumbnail)) AS raw_json,
           f.ingested_at
    FROM ranked_products r JOIN first_seen_products f ON r.id = f.id
    WHERE rn = 1
),
bad_cart_loads AS (
    SELECT DISTINCT load_id FROM cart_feed
    WHERE id IS NULL
       OR len(list_filter(coalesce(products, []), lambda x: x.id IS NULL)) > 0
       OR (total IS NOT NULL AND try_cast(cast(total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
       OR (discounted_total IS NOT NULL AND try_cast(cast(discounted_total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
       OR (total_products IS NOT NULL AND try_cast(total_products AS INTEGER) IS NULL)
       OR (total_quantity IS NOT NULL AND try_cast(total_quantity AS INTEGER) IS NULL)
       OR len(list_filter(coalesce(products, []), lambda x:
              (x.price IS NOT NULL AND try_cast(cast(x.price AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
           OR (x.total IS NOT NULL AND try_cast(cast(x.total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
           OR (x.discounted_total IS NOT NULL AND try_cast(cast(x.discounted_total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
           OR (x.discount_percentage IS NOT NULL AND try_cast(cast(x.discount_percentage AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
           OR (x.quantity IS NOT NULL AND try_cast(x.quantity AS INTEGER) IS NULL))) > 0
),
accepted_carts AS (
    SELECT * FROM cart_feed WHERE load_id NOT IN (SELECT load_id FROM bad_cart_loads)
),
raw_carts AS (
    SELECT id AS cart_id, user_id,
           cast(cast(total AS VARCHAR) AS DECIMAL(12,2)) AS total,
           cast(cast(discounted_total AS VARCHAR) AS DECIMAL(12,2)) AS discounted_total,
           cast(total_products AS INTEGER) AS total_products,
           cast(total_quantity AS INTEGER) AS total_quantity,
           to_json(struct_pack(id := id, user_id := user_id, total := total, discounted_total := discounted_total,
                               total_products := total_products, total_quantity := total_quantity,
                               products := products)) AS raw_json,
           fetched_at AS ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY load_id DESC, seq DESC, fetched_at DESC) AS rn
          FROM accepted_carts)
    WHERE rn = 1
),
landed_lines AS (
    SELECT id AS cart_id, load_id, seq, fetched_at, products[i] AS line, i AS line_number
    FROM (SELECT *, unnest(generate_series(1, len(products))) AS i
          FROM accepted_carts WHERE products IS NOT NULL AND len(products) > 0)
),
raw_cart_items AS (
    SELECT cart_id, cast(line_number AS INTEGER) AS line_number, line.id AS product_id, line.title AS title,
           cast(cast(line.price AS VARCHAR) AS DECIMAL(12,2)) AS price,
           cast(line.quantity AS INTEGER) AS quantity,
           cast(cast(line.total AS VARCHAR) AS DECIMAL(12,2)) AS total,
           cast(cast(line.discount_percentage AS VARCHAR) AS DECIMAL(5,2)) AS discount_percentage,
           cast(cast(line.discounted_total AS VARCHAR) AS DECIMAL(12,2)) AS discounted_total,
           line.thumbnail AS thumbnail, fetched_at AS ingested_at
    FROM (SELECT *, row_number() OVER (PARTITION BY cart_id, line_number
                                       ORDER BY load_id DESC, seq DESC, fetched_at DESC) AS rn
          FROM landed_lines)
    WHERE rn = 1
),
envelope_counts AS (
    SELECT coalesce(m.envelope_id, h.envelope_id) AS envelope_id, m.extracted_at,
           m.total_users AS declared, coalesce(h.held, 0) AS held
    FROM user_manifests m
    FULL OUTER JOIN (SELECT envelope_id, count(*) AS held FROM user_feed GROUP BY envelope_id) h
      ON m.envelope_id = h.envelope_id
),
bad_user_envelopes AS (
    SELECT DISTINCT envelope_id FROM user_feed
    WHERE id IS NULL
       OR length(first_name) > 255 OR length(last_name) > 255 OR length(maiden_name) > 255
       OR length(username) > 255 OR length(address.city) > 255 OR length(address.state) > 255
       OR length(address.country) > 255 OR length(gender) > 50
       OR (birth_date IS NOT NULL AND NOT coalesce(
              regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
              AND try_cast(birth_date AS DATE) IS NOT NULL, false))
),
accepted_envelopes AS (
    SELECT envelope_id, extracted_at FROM envelope_counts
    WHERE held > 0 AND declared IS NOT NULL AND declared = held
      AND envelope_id NOT IN (SELECT envelope_id FROM bad_user_envelopes)
),
raw_users AS (
    SELECT id AS user_id, first_name, last_name, maiden_name, cast(age AS INTEGER) AS age, gender, email,
           phone, username,
           CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN try_cast(birth_date AS DATE) END AS birth_date,
           image AS image_url, address.address AS address_line, address.city AS address_city,
           address.state AS address_state, address.country AS address_country,
           company.name AS company_name,
           to_json(struct_pack(id := id, first_name := first_name, last_name := last_name,
                               maiden_name := maiden_name, age := age, gender := gender, email := email,
                               phone := phone, username := username, birth_date := birth_date,
                               image := image, address := address, company := company, role := role)) AS raw_json,
           extracted_at AS ingested_at
    FROM (SELECT u.*, e.extracted_at,
                 row_number() OVER (PARTITION BY u.id ORDER BY e.extracted_at DESC, u.envelope_id DESC, u.seq DESC) AS rn
          FROM user_feed u JOIN accepted_envelopes e ON u.envelope_id = e.envelope_id)
    WHERE rn = 1
)
