-- uses: presence
-- A market with exports has the status of the highest floor that its covered share reaches.
WITH floors(share, name) AS (
  VALUES (-1e300, 'UNDEREXPLORED'), (0.05, 'DEVELOPING'), (0.15, 'MATURE')
),
sold AS (
  SELECT markets.*, country, coalesce(value_usd, 0) / 1e9 AS billions
  FROM markets LEFT JOIN presence ON contains(lower(country), lower(pais))
),
covered AS (SELECT *, billions / mercado_bi AS share FROM sold)
SELECT pais AS market, country AS matched_country, mercado_bi AS size_bn, crescimento AS growth, risco AS risk,
       billions AS presence_bn,
       round(mercado_bi * 0.4 * (1 - share) * (1 + crescimento * 0.3) * (1 - risco * 0.3), 3) AS score,
       if(billions = 0, 'UNEXPLORED',
          coalesce((SELECT max_by(name, floors.share) FROM floors WHERE floors.share <= covered.share), 'MATURE')) AS status
FROM covered
