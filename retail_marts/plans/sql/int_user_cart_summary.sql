-- int user cart summary
SELECT * FROM int_user_cart_summary
