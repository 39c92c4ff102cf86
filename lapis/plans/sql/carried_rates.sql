-- uses: exports, fx_silver
-- Monthly exports at the latest rate known by then, or at the first rate before that.
WITH m AS (SELECT period, sum(value_usd) AS usd, sum(value_local) AS published FROM exports GROUP BY period),
f AS (SELECT * FROM fx_silver WHERE avg_rate IS NOT NULL),
j AS (
  SELECT m.*, coalesce(
    (SELECT max(f.period) FROM f WHERE f.period <= m.period), (SELECT min(f.period) FROM f)
  ) AS rate_period FROM m
)
SELECT j.period, usd AS value_usd, rate_period, avg_rate AS rate,
       datediff('month', (rate_period || '-01')::DATE, (j.period || '-01')::DATE)::INTEGER AS months_carried,
       usd * avg_rate AS value_local, published AS published_local
FROM j LEFT JOIN f ON f.period = rate_period
