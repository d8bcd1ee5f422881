-- check constraints
SELECT * FROM (
    SELECT 'product_feed' AS feed, load_id AS unit_id, seq, id AS record_id, unnest(list_filter([
        CASE WHEN id IS NULL THEN 'key_null' END,
        CASE WHEN length(title) > 255 OR length(category) > 255 OR length(brand) > 255 OR length(sku) > 255
             THEN 'too_long' END,
        CASE WHEN (price IS NOT NULL AND try_cast(cast(price AS VARCHAR) AS DECIMAL(10,2)) IS NULL)
               OR (discount_percentage IS NOT NULL AND try_cast(cast(discount_percentage AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
               OR (rating IS NOT NULL AND try_cast(cast(rating AS VARCHAR) AS DECIMAL(3,2)) IS NULL)
               OR (stock IS NOT NULL AND try_cast(stock AS INTEGER) IS NULL)
               OR (weight IS NOT NULL AND try_cast(try_cast(cast(weight AS VARCHAR) AS DECIMAL(38,0)) AS INTEGER) IS NULL)
             THEN 'out_of_range' END], lambda x: x IS NOT NULL)) AS rule
    FROM (SELECT DISTINCT * FROM product_feed)
    UNION ALL
    SELECT 'cart_feed', load_id, seq, id, unnest(list_filter([
        CASE WHEN id IS NULL THEN 'key_null' END,
        CASE WHEN len(list_filter(coalesce(products, []), lambda x: x.id IS NULL)) > 0 THEN 'required_null' END,
        CASE WHEN (total IS NOT NULL AND try_cast(cast(total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
               OR (discounted_total IS NOT NULL AND try_cast(cast(discounted_total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
               OR (total_products IS NOT NULL AND try_cast(total_products AS INTEGER) IS NULL)
               OR (total_quantity IS NOT NULL AND try_cast(total_quantity AS INTEGER) IS NULL)
               OR len(list_filter(coalesce(products, []), lambda x:
                      (x.price IS NOT NULL AND try_cast(cast(x.price AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
                   OR (x.total IS NOT NULL AND try_cast(cast(x.total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
                   OR (x.discounted_total IS NOT NULL AND try_cast(cast(x.discounted_total AS VARCHAR) AS DECIMAL(12,2)) IS NULL)
                   OR (x.discount_percentage IS NOT NULL AND try_cast(cast(x.discount_percentage AS VARCHAR) AS DECIMAL(5,2)) IS NULL)
                   OR (x.quantity IS NOT NULL AND try_cast(x.quantity AS INTEGER) IS NULL))) > 0
             THEN 'out_of_range' END], lambda x: x IS NOT NULL))
    FROM (SELECT DISTINCT * FROM cart_feed)
    UNION ALL
    SELECT 'user_feed', envelope_id, seq, id, unnest(list_filter([
        CASE WHEN id IS NULL THEN 'key_null' END,
        CASE WHEN length(first_name) > 255 OR length(last_name) > 255 OR length(maiden_name) > 255
               OR length(username) > 255 OR length(address.city) > 255 OR length(address.state) > 255
               OR length(address.country) > 255 OR length(gender) > 50 THEN 'too_long' END,
        CASE WHEN birth_date IS NOT NULL AND NOT coalesce(
                  regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                  AND try_cast(birth_date AS DATE) IS NOT NULL, false) THEN 'bad_date' END], lambda x: x IS NOT NULL))
    FROM (SELECT DISTINCT * FROM user_feed)
)
