-- uses: exports
-- Yearly Herfindahl index over destination names.
WITH g AS (SELECT year, country, sum(value_usd) AS v FROM exports GROUP BY ALL),
     t AS (SELECT year, sum(v) AS total FROM g GROUP BY year)
SELECT g.year, round(sum((g.v / t.total) * (g.v / t.total)), 4) AS hhi_destination, count(*)::BIGINT AS n_countries
FROM g JOIN t USING (year) GROUP BY g.year
