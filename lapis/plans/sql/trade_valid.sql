-- uses:
-- Bronze trade rows passing the silver validity test.
SELECT * FROM trade_bronze
WHERE ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0
