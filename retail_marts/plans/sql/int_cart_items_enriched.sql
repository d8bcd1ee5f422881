-- int cart items enriched
SELECT * FROM int_cart_items_enriched
