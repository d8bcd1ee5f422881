-- stg users as written
SELECT * FROM stg_users_aw
