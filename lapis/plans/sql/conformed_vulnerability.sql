-- uses: trade_silver, vulnerability
-- The vulnerability index with every destination code under its most frequent name.
WITH n AS (SELECT country_code, country, count(*) AS n FROM trade_silver WHERE country_code IS NOT NULL AND country IS NOT NULL GROUP BY ALL),
a AS (SELECT country_code, country AS agreed FROM n QUALIFY row_number() OVER (PARTITION BY country_code ORDER BY n DESC, country) = 1),
s AS (SELECT t.* REPLACE (coalesce(agreed, country) AS country) FROM trade_silver t LEFT JOIN a USING (country_code)),
d AS (SELECT year, round(sum(v * v) / (sum(v) * sum(v)), 4) AS h, count(*) AS n FROM (SELECT year, country, sum(value_usd) AS v FROM s GROUP BY ALL) GROUP BY year),
raw AS (SELECT d.year, h, n, 0.5 * h + 0.3 * hhi_product + 0.2 * least(seasonality, 1.0) AS r, n_countries, score AS published FROM d JOIN vulnerability USING (year))
SELECT year, h AS hhi_destination, n::BIGINT AS n_countries, round(r, 4) AS score,
       CASE WHEN r >= 0.65 THEN 'HIGH' WHEN r >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level,
       n_countries AS published_countries, published AS published_score
FROM raw
