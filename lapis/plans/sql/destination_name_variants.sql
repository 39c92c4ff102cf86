-- uses: trade_silver
-- Destination codes written with two or more names.
WITH p AS (
  SELECT country_code, country, count(*) AS n FROM trade_silver
  WHERE country_code IS NOT NULL AND country IS NOT NULL GROUP BY ALL
)
SELECT country_code, count(*)::BIGINT AS n_names, list_sort(list(country)) AS names, sum(n)::BIGINT AS n_rows
FROM p GROUP BY country_code HAVING count(*) >= 2
