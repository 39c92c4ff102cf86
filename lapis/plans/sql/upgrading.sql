-- uses: appreciation
-- The mean price of either category in each month, side by side.
WITH side AS (
  SELECT period, category, avg(price_m2) AS price FROM appreciation GROUP BY ALL
)
SELECT months.period, finished.price AS processed_price, rough.price AS raw_price,
       round(finished.price / nullif(rough.price, 0), 2) AS ratio
FROM (SELECT DISTINCT period FROM appreciation) AS months
LEFT JOIN side AS finished ON finished.period IS NOT DISTINCT FROM months.period AND finished.category = 'PROCESSED'
LEFT JOIN side AS rough ON rough.period IS NOT DISTINCT FROM months.period AND rough.category = 'RAW'
