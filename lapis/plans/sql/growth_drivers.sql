-- uses: trade_silver
-- Yearly change per destination, split into volume, price, products won and products lost.
WITH t AS (
  SELECT year, country_code AS c, replace(product_code, '.', '') AS p, sum(value_usd) AS v, sum(weight_kg) AS w FROM trade_silver GROUP BY ALL
),
y AS (SELECT DISTINCT year FROM t WHERE year - 1 IN (SELECT year FROM t)),
b AS (SELECT year + 1 AS year, c, p, v, w FROM t),
j AS (
  SELECT coalesce(t.year, b.year) AS year, CASE WHEN t.year IS NULL THEN b.c ELSE t.c END AS c, t.v AS v1, t.w AS w1, b.v AS v0, b.w AS w0
  FROM t FULL JOIN b ON t.year = b.year AND t.c IS NOT DISTINCT FROM b.c AND t.p IS NOT DISTINCT FROM b.p
)
SELECT year, c AS country_code, coalesce(sum(v1), 0) - coalesce(sum(v0), 0) AS change_usd,
       coalesce(sum((w1 - w0) * (v0 / w0 + v1 / w1) / 2), 0) AS volume_usd, coalesce(sum((v1 / w1 - v0 / w0) * (w0 + w1) / 2), 0) AS price_usd,
       coalesce(sum(v1) FILTER (v0 IS NULL), 0) AS won_usd, -coalesce(sum(v0) FILTER (v1 IS NULL), 0) AS lost_usd
FROM j WHERE year IN (SELECT year FROM y) GROUP BY year, c
