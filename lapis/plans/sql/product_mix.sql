-- uses: slice_exports
-- Value and share per product of the default slice.
WITH g AS (SELECT product, sum(value_usd) AS value_usd FROM slice_exports WHERE product IS NOT NULL GROUP BY product)
SELECT product, value_usd, value_usd / nullif(sum(value_usd) OVER (), 0) AS share FROM g
