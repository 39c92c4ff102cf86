-- uses: exports
-- Value per destination name in the latest year.
SELECT country, sum(value_usd) AS value_usd FROM exports
WHERE year = (SELECT max(year) FROM exports) GROUP BY country
