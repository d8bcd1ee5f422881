-- dim users as written
SELECT * FROM dim_users_aw
