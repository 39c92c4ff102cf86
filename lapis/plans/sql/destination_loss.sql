-- uses: exports, vulnerability
-- The latest year with each destination's rows removed, and the index computed again on what is left.
WITH e AS (SELECT * FROM exports WHERE year = (SELECT max(year) FROM exports)),
c AS (SELECT country AS gone, sum(value_usd) AS lost FROM e GROUP BY country),
r AS (SELECT gone, e.* FROM c JOIN e ON e.country IS DISTINCT FROM gone),
d AS (SELECT gone, round(sum(v * v) / (sum(v) * sum(v)), 4) AS h FROM (SELECT gone, country, sum(value_usd) AS v FROM r GROUP BY ALL) GROUP BY gone),
p AS (SELECT gone, round(sum(v * v) / (sum(v) * sum(v)), 4) AS h FROM (SELECT gone, product, sum(value_usd) AS v FROM r GROUP BY ALL) GROUP BY gone),
m AS (SELECT gone, coalesce(round(stddev_samp(v) / avg(v), 4), 0) AS cv FROM (SELECT gone, month, sum(value_usd) AS v FROM r GROUP BY ALL) GROUP BY gone),
raw AS (
  SELECT d.gone, d.h, 0.5 * d.h + 0.3 * p.h + 0.2 * least(m.cv, 1.0) AS s
  FROM d JOIN p ON p.gone IS NOT DISTINCT FROM d.gone JOIN m ON m.gone IS NOT DISTINCT FROM d.gone
)
SELECT c.gone AS country, lost AS lost_usd, lost * 100 / (SELECT sum(lost) FROM c) AS lost_pct, raw.h AS hhi_without,
       round(s, 4) AS score_without, CASE WHEN s >= 0.65 THEN 'HIGH' WHEN s >= 0.35 THEN 'MEDIUM' WHEN s IS NOT NULL THEN 'LOW' END AS risk_without,
       (SELECT score FROM vulnerability ORDER BY year DESC LIMIT 1) AS score
FROM c LEFT JOIN raw ON raw.gone IS NOT DISTINCT FROM c.gone
