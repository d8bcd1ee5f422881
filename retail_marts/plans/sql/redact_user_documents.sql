-- redact user documents
SELECT envelope_id, seq, id AS user_id,
       to_json(struct_pack(id := id, first_name := first_name, last_name := last_name,
                           maiden_name := maiden_name, age := age, gender := gender, email := email,
                           phone := phone, username := username, birth_date := birth_date,
                           image := image, address := address, company := company, role := role)) AS raw_json
FROM user_feed
