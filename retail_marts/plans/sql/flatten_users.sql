-- flatten users
SELECT envelope_id, seq, id AS user_id, first_name, last_name, maiden_name,
       try_cast(age AS INTEGER) AS age, gender, email, phone, username,
       CASE WHEN regexp_full_match(birth_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
            THEN try_cast(birth_date AS DATE) END AS birth_date,
       image AS image_url, address.address AS address_line, address.city AS address_city,
       address.state AS address_state, address.country AS address_country, company.name AS company_name
FROM user_feed
