-- int user cart summary as written
SELECT * FROM int_user_cart_summary_aw
