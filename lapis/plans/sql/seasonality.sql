-- uses: exports
-- Yearly coefficient of variation of monthly totals.
WITH m AS (SELECT year, month, sum(value_usd) AS v FROM exports GROUP BY ALL)
SELECT year, round(stddev_samp(v) / nullif(avg(v), 0), 4) AS cv FROM m GROUP BY year
