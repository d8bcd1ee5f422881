-- dim users
SELECT * FROM dim_users
