-- uses: slice_exports
-- Calendar-month matrix of the eight largest destinations of the default slice.
WITH top AS (
  SELECT country FROM slice_exports WHERE country IS NOT NULL GROUP BY country
  ORDER BY sum(value_usd) DESC, country ASC LIMIT 8
)
SELECT country,
  sum(CASE WHEN month = 1 THEN value_usd ELSE 0.0 END) AS m01, sum(CASE WHEN month = 2 THEN value_usd ELSE 0.0 END) AS m02,
  sum(CASE WHEN month = 3 THEN value_usd ELSE 0.0 END) AS m03, sum(CASE WHEN month = 4 THEN value_usd ELSE 0.0 END) AS m04,
  sum(CASE WHEN month = 5 THEN value_usd ELSE 0.0 END) AS m05, sum(CASE WHEN month = 6 THEN value_usd ELSE 0.0 END) AS m06,
  sum(CASE WHEN month = 7 THEN value_usd ELSE 0.0 END) AS m07, sum(CASE WHEN month = 8 THEN value_usd ELSE 0.0 END) AS m08,
  sum(CASE WHEN month = 9 THEN value_usd ELSE 0.0 END) AS m09, sum(CASE WHEN month = 10 THEN value_usd ELSE 0.0 END) AS m10,
  sum(CASE WHEN month = 11 THEN value_usd ELSE 0.0 END) AS m11, sum(CASE WHEN month = 12 THEN value_usd ELSE 0.0 END) AS m12
FROM slice_exports WHERE country IN (SELECT country FROM top) GROUP BY country
