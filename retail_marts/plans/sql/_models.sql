-- The 14 models in their documented meaning, then the as-written variants
-- (suffix _aw). Means are rounded half away from zero from the exact value:
-- sign(s) * ((2|s| + n) // 2n) over the sum s of values in hundredths.
stg_products AS (
    SELECT product_id, title AS product_title, description, category, price, discount_percentage, rating,
           stock, brand, sku, weight, raw_json, ingested_at
    FROM raw_products
),
stg_users AS (
    SELECT user_id, first_name, coalesce(first_name, '') || ' ' || coalesce(last_name, '') AS full_name,
           maiden_name, age, gender, email, phone, username, birth_date, image_url, address_city,
           address_state, address_country, company_name, raw_json, ingested_at
    FROM raw_users
),
stg_carts AS (
    SELECT cart_id, user_id, total, discounted_total, total_products, total_quantity, raw_json, ingested_at
    FROM raw_carts
),
stg_cart_items AS (
    SELECT cart_id, line_number, product_id, title, price, quantity, total, discount_percentage,
           discounted_total, thumbnail, ingested_at
    FROM raw_cart_items
),
int_cart_items_enriched AS (
    SELECT i.cart_id, i.line_number, u.user_id, i.product_id, i.title AS product_title, p.brand, i.price,
           i.quantity, i.total AS item_total, i.discount_percentage, i.discounted_total,
           u.address_city AS user_city, p.category, u.address_city, u.address_country, i.ingested_at
    FROM stg_cart_items i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_carts c ON i.cart_id = c.cart_id
    LEFT JOIN stg_users u ON c.user_id = u.user_id
),
product_line_totals AS (
    SELECT product_id,
           cast(sum(quantity) AS BIGINT) AS total_quantity_sold,
           cast(sum(total) AS DECIMAL(22,2)) AS gross_revenue,
           cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue,
           cast(CASE WHEN count(discount_percentage) > 0 THEN
                sign(cast(sum(discount_percentage * 100) AS HUGEINT))
                * ((2 * abs(cast(sum(discount_percentage * 100) AS HUGEINT)) + count(discount_percentage))
                   // (2 * count(discount_percentage))) / 100.0 END AS DECIMAL(5,2)) AS average_discount_percentage,
           cast(timezone('UTC', max(ingested_at)) AS DATE) AS ingested_at
    FROM stg_cart_items
    GROUP BY product_id
),
int_product_sales_summary AS (
    SELECT p.product_id, p.product_title, p.category, p.brand, p.price, p.sku, p.rating,
           p.stock AS current_stock, s.total_quantity_sold, s.gross_revenue, s.discounted_revenue,
           s.average_discount_percentage, s.ingested_at
    FROM stg_products p LEFT JOIN product_line_totals s ON p.product_id = s.product_id
),
user_cart_totals AS (
    SELECT user_id, count(cart_id) AS number_of_carts, cast(sum(total_quantity) AS BIGINT) AS total_quantity,
           cast(sum(total) AS DECIMAL(22,2)) AS gross_revenue,
           cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue
    FROM stg_carts
    GROUP BY user_id
),
int_user_cart_summary AS (
    SELECT u.user_id, u.full_name, u.email, u.address_city, u.address_country,
           cast(coalesce(c.number_of_carts, 0) AS BIGINT) AS number_of_carts, c.total_quantity,
           c.gross_revenue, c.discounted_revenue,
           cast(CASE WHEN c.number_of_carts > 0 THEN
                sign(cast(c.discounted_revenue * 100 AS HUGEINT))
                * ((2 * abs(cast(c.discounted_revenue * 100 AS HUGEINT)) + c.number_of_carts)
                   // (2 * c.number_of_carts)) / 100.0 END AS DECIMAL(22,2)) AS average_cart_value,
           u.ingested_at
    FROM stg_users u LEFT JOIN user_cart_totals c ON u.user_id = c.user_id
),
dim_products AS (
    SELECT product_id, product_title, description, category, brand, sku, price, discount_percentage, rating,
           stock, weight, ingested_at
    FROM stg_products
),
dim_users AS (
    SELECT user_id, first_name, full_name, age, gender, email, phone, username, birth_date, address_city,
           address_state, address_country, company_name, ingested_at
    FROM stg_users
),
fct_sales AS (
    SELECT cart_id, line_number, user_id, product_id, product_title, category, brand, price, quantity,
           item_total, discount_percentage, discounted_total, user_city, address_country AS user_country,
           ingested_at
    FROM int_cart_items_enriched
),
mart_product_performance AS (
    SELECT product_id, product_title, category, brand, price, sku, rating, current_stock, total_quantity_sold,
           gross_revenue, discounted_revenue, average_discount_percentage
    FROM int_product_sales_summary
),
mart_customer_performance AS (
    SELECT user_id, full_name, email, address_city, address_country, number_of_carts, total_quantity,
           gross_revenue, discounted_revenue, average_cart_value
    FROM int_user_cart_summary
),
mart_category_performance AS (
    SELECT category,
           cast(sum(quantity) AS BIGINT) AS total_quantity_sold,
           cast(sum(item_total) AS DECIMAL(22,2)) AS gross_revenue,
           cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue,
           cast(CASE WHEN count(discount_percentage) > 0 THEN
                sign(cast(sum(discount_percentage * 100) AS HUGEINT))
                * ((2 * abs(cast(sum(discount_percentage * 100) AS HUGEINT)) + count(discount_percentage))
                   // (2 * count(discount_percentage))) / 100.0 END AS DECIMAL(5,2)) AS average_discount_percentage,
           count(DISTINCT product_id) AS number_of_product,
           count(*) AS number_of_cart_lines
    FROM fct_sales
    GROUP BY category
),
mart_inventory_risk AS (
    SELECT product_id, product_title, category, brand, current_stock, total_quantity_sold, gross_revenue, rating,
           CASE WHEN current_stock < total_quantity_sold THEN 'high_risk'
                WHEN cast(current_stock AS HUGEINT) * (SELECT count(total_quantity_sold) FROM mart_product_performance)
                     < (SELECT sum(total_quantity_sold) FROM mart_product_performance) THEN 'medium_risk'
                ELSE 'low_risk' END AS inventory_risk_level
    FROM mart_product_performance
),
stg_users_aw AS (
    SELECT user_id, first_name, full_name, maiden_name, age, gender, email, phone, username, birth_date,
           image_url, address_city, address_state, address_country, company_name, raw_json AS ingested_at
    FROM stg_users
),
dim_users_aw AS (
    SELECT user_id, first_name, full_name, age, gender, email, phone, username, birth_date, address_city,
           address_state, address_country, company_name, ingested_at
    FROM stg_users_aw
),
fct_sales_aw AS (
    SELECT i.cart_id, i.line_number, u.user_id, i.product_id, i.title AS product_title, p.category, p.brand,
           i.price, i.quantity, i.total AS item_total, i.discount_percentage, i.discounted_total,
           u.address_city AS user_city, u.address_country AS user_country, i.ingested_at
    FROM stg_cart_items i
    LEFT JOIN stg_products p ON i.product_id = p.product_id
    LEFT JOIN stg_users u ON i.line_number = u.user_id
),
int_user_cart_summary_aw AS (
    SELECT u.user_id, u.full_name, u.email, u.address_city, u.address_country,
           cast(coalesce(c.number_of_carts, 0) AS BIGINT) AS number_of_carts, c.total_quantity,
           c.gross_revenue, c.discounted_revenu,
           cast(CASE WHEN c.number_of_carts > 0 THEN
                sign(cast(c.discounted_revenu * 100 AS HUGEINT))
                * ((2 * abs(cast(c.discounted_revenu * 100 AS HUGEINT)) + c.number_of_carts)
                   // (2 * c.number_of_carts)) / 100.0 END AS DECIMAL(22,2)) AS average_cart_value,
           u.ingested_at
    FROM stg_users_aw u
    LEFT JOIN (SELECT user_id, total_quantity, count(cart_id) AS number_of_carts,
                      cast(sum(total) AS DECIMAL(22,2)) AS gross_revenue,
                      cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenu
               FROM stg_carts GROUP BY user_id, total_quantity) c
      ON u.user_id = c.user_id
),
int_product_sales_summary_aw AS (
    SELECT p.product_id, p.product_title, p.category, p.brand, p.price, p.sku, p.rating,
           p.stock AS current_stock, s.discounted_total_sold, s.gross_revenue, s.discounted_revenue,
           s.average_discounted_percentage, s.ingested_at
    FROM stg_products p
    LEFT JOIN (SELECT product_id, cast(timezone('UTC', ingested_at) AS DATE) AS ingested_at,
                      cast(sum(quantity) AS BIGINT) AS discounted_total_sold,
                      cast(sum(total) AS DECIMAL(22,2)) AS gross_revenue,
                      cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue,
                      cast(CASE WHEN count(discount_percentage) > 0 THEN
                           sign(cast(sum(discount_percentage * 100) AS HUGEINT))
                           * ((2 * abs(cast(sum(discount_percentage * 100) AS HUGEINT)) + count(discount_percentage))
                              // (2 * count(discount_percentage))) / 100.0 END AS DECIMAL(5,2))
                           AS average_discounted_percentage
               FROM stg_cart_items GROUP BY 1, 2) s
      ON p.product_id = s.product_id
),
mart_product_performance_aw AS (
    SELECT product_id, product_title, category, brand, price, sku, rating, current_stock,
           discounted_total_sold AS total_quantity_sold, gross_revenue, discounted_revenue,
           average_discounted_percentage
    FROM int_product_sales_summary_aw
),
mart_customer_performance_aw AS (
    SELECT user_id, full_name, email, address_city, address_country, number_of_carts, total_quantity,
           gross_revenue, discounted_revenu, average_cart_value
    FROM int_user_cart_summary_aw
),
mart_inventory_risk_aw AS (
    SELECT product_id, product_title, category, brand, current_stock, total_quantity_sold, gross_revenue, rating,
           CASE WHEN current_stock < total_quantity_sold THEN 'high_risk'
                WHEN cast(current_stock AS HUGEINT) * (SELECT count(total_quantity_sold) FROM mart_product_performance_aw)
                     < (SELECT sum(total_quantity_sold) FROM mart_product_performance_aw) THEN 'medium_risk'
                ELSE 'low_risk' END AS inventory_risk_level
    FROM mart_product_performance_aw
),
mart_category_performance_aw AS (
    SELECT category,
           cast(sum(quantity) AS BIGINT) AS total_quantity_sold,
           cast(sum(item_total) AS DECIMAL(22,2)) AS gross_revenue,
           cast(sum(discounted_total) AS DECIMAL(22,2)) AS discounted_revenue,
           cast(CASE WHEN count(discount_percentage) > 0 THEN
                sign(cast(sum(discount_percentage * 100) AS HUGEINT))
                * ((2 * abs(cast(sum(discount_percentage * 100) AS HUGEINT)) + count(discount_percentage))
                   // (2 * count(discount_percentage))) / 100.0 END AS DECIMAL(5,2)) AS average_discount_percentage,
           count(product_id) AS number_of_product,
           count(*) AS number_of_cart_lines
    FROM fct_sales_aw
    GROUP BY category
)
