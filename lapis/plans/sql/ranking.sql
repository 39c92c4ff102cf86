-- uses: exports
-- Destinations ranked within each year.
WITH d AS (SELECT year, country, continent, sum(value_usd) AS value_usd FROM exports GROUP BY ALL)
SELECT year, country, continent, value_usd,
       round(value_usd * 100.0 / sum(value_usd) OVER (PARTITION BY year), 2) AS pct_total,
       row_number() OVER (PARTITION BY year ORDER BY value_usd DESC, country ASC NULLS LAST, continent ASC NULLS LAST)::BIGINT AS rank
FROM d
