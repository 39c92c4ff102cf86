-- uses: exports
-- The two latest years side by side for each value of each dimension.
WITH yrs AS (SELECT DISTINCT year FROM exports ORDER BY year DESC LIMIT 2),
b AS (SELECT CASE WHEN count(*) = 2 THEN min(year) END AS a, max(year) AS t FROM yrs),
e AS (SELECT x.* FROM exports x, b WHERE x.year = b.a OR x.year = b.t),
u AS (
  SELECT 'country' AS dim, country AS dim_value, year, value_usd FROM e
  UNION ALL SELECT 'product', product, year, value_usd FROM e
  UNION ALL SELECT 'state', state, year, value_usd FROM e
  UNION ALL SELECT 'month', month::VARCHAR, year, value_usd FROM e
),
g AS (
  SELECT dim, dim_value,
         sum(CASE WHEN year = (SELECT a FROM b) THEN value_usd ELSE 0.0 END) AS value_base,
         sum(CASE WHEN year = (SELECT t FROM b) THEN value_usd ELSE 0.0 END) AS value_target
  FROM u GROUP BY dim, dim_value
)
SELECT dim, dim_value, value_base, value_target, value_target - value_base AS change_abs,
       round_even((value_target - value_base) / CASE WHEN value_base = 0 THEN 1.0 ELSE value_base END * 100.0, 1) AS change_pct
FROM g
