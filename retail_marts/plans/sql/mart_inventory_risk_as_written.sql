-- mart inventory risk as written
SELECT * FROM mart_inventory_risk_aw
