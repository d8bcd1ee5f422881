-- stg users
SELECT * FROM stg_users
