-- brand performance
SELECT brand, count(*) AS products, count(total_quantity_sold) AS products_sold,
       cast(sum(total_quantity_sold) AS BIGINT) AS total_quantity_sold,
       cast(sum(gross_revenue) AS DECIMAL(22,2)) AS gross_revenue,
       cast(sum(discounted_revenue) AS DECIMAL(22,2)) AS discounted_revenue
FROM mart_product_performance GROUP BY brand
