-- dim products
SELECT * FROM dim_products
