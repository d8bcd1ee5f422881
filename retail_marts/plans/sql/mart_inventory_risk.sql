-- mart inventory risk
SELECT * FROM mart_inventory_risk
