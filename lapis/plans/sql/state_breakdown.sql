-- uses: slice_exports
-- Value per state of the default slice, ranked.
WITH g AS (SELECT state, sum(value_usd) AS value_usd FROM slice_exports WHERE state IS NOT NULL GROUP BY state)
SELECT state, value_usd, row_number() OVER (ORDER BY value_usd DESC, state ASC)::BIGINT AS rank FROM g
