-- products at risk
SELECT * FROM mart_inventory_risk WHERE inventory_risk_level IN ('high_risk', 'medium_risk')
