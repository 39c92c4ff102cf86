-- uses:
-- Bronze trade rows the cleaning drops, with the first rule broken.
SELECT *, CASE WHEN ncmCode IS NULL THEN 'NULL_CODE'
               WHEN metricFOB IS NULL OR metricFOB <= 0 THEN 'BAD_VALUE'
               ELSE 'BAD_WEIGHT' END AS reason
FROM trade_bronze
WHERE NOT coalesce(ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0, false)
