-- uses: slice_exports
-- Ten largest destination names of the default slice.
WITH g AS (SELECT country, sum(value_usd) AS value_usd FROM slice_exports WHERE country IS NOT NULL GROUP BY country)
SELECT country, value_usd, row_number() OVER (ORDER BY value_usd DESC, country ASC)::BIGINT AS rank
FROM g ORDER BY value_usd DESC, country ASC LIMIT 10
