-- uses: exports, fx_silver
-- Export value per year by whether its month has a rate, converted at that rate and at the fallback.
WITH rated AS (
  SELECT e.year, e.value_usd, f.avg_rate, (SELECT avg(avg_rate) FROM fx_silver) AS fallback
  FROM exports e LEFT JOIN fx_silver f ON e.period = f.period
), sums AS (
  SELECT year, any_value(fallback) AS fallback,
         coalesce(sum(value_usd) FILTER (avg_rate IS NOT NULL), 0) AS quoted_usd,
         coalesce(sum(value_usd) FILTER (avg_rate IS NULL), 0) AS unquoted_usd,
         coalesce(sum(value_usd * avg_rate), 0) AS own
  FROM rated GROUP BY year
)
SELECT year, quoted_usd, unquoted_usd, CASE WHEN fallback IS NOT NULL THEN own END AS quoted_local,
       quoted_usd * fallback AS quoted_at_fallback, unquoted_usd * fallback AS unquoted_local,
       unquoted_usd * fallback / nullif(own + unquoted_usd * fallback, 0) AS fallback_share
FROM sums
