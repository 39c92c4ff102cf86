-- uses: presence
-- Markets with every destination that means them: contained, or one character apart, in plain letters.
WITH m AS (SELECT *, trim(regexp_replace(strip_accents(lower(pais)), '\s+', ' ', 'g')) AS a FROM markets),
p AS (SELECT *, trim(regexp_replace(strip_accents(lower(country)), '\s+', ' ', 'g')) AS b FROM presence WHERE country IS NOT NULL),
j AS (
  SELECT m.*, country, value_usd, NOT contains(lower(country), lower(pais)) AS missed
  FROM m LEFT JOIN p ON contains(b, a) OR (length(a) >= 5 AND length(b) >= 5 AND levenshtein(a, b) = 1)
),
g AS (
  SELECT pais, mercado_bi AS size, crescimento, risco, coalesce(list(country ORDER BY country) FILTER (country IS NOT NULL), []) AS names,
         coalesce(sum(value_usd), 0) / 1e9 AS bn, coalesce(sum(value_usd) FILTER (missed), 0) / 1e9 AS missed
  FROM j GROUP BY ALL
)
SELECT pais AS market, names, bn AS presence_bn, missed AS missed_bn,
       round(0.4 * size * (1 + 0.3 * crescimento) * (1 - bn / size) * (1 - 0.3 * risco), 3) AS score,
       CASE WHEN bn = 0 THEN 'UNEXPLORED' WHEN bn / size < 0.05 THEN 'UNDEREXPLORED' WHEN bn / size < 0.15 THEN 'DEVELOPING' ELSE 'MATURE' END AS status
FROM g
