-- uses: annual_totals, vulnerability, ranking
-- One-row summary of the latest year.
WITH t AS (SELECT * FROM annual_totals ORDER BY year DESC LIMIT 1),
v AS (SELECT * FROM vulnerability ORDER BY year DESC LIMIT 1),
r AS (
  SELECT string_agg(coalesce(country, 'None') || ' (' || printf('%.1f', round(pct_total, 1)) || '%)', ', ' ORDER BY rank) AS top3
  FROM ranking WHERE year = (SELECT max(year) FROM ranking) AND rank <= 3
)
SELECT (SELECT year FROM t)::INTEGER AS year, (SELECT total_usd FROM t) AS total_usd,
       (SELECT n_countries FROM t)::BIGINT AS n_countries, (SELECT score FROM v) AS score,
       (SELECT risk_level FROM v) AS risk_level, (SELECT top3 FROM r) AS top3
