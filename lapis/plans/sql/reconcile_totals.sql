-- uses: exports
-- Raw bronze total against the exports total.
WITH t AS (
  SELECT coalesce((SELECT sum(metricFOB::DOUBLE) FROM trade_bronze), 0.0) AS bronze_usd,
         coalesce((SELECT sum(value_usd) FROM exports), 0.0) AS gold_usd
)
SELECT bronze_usd, gold_usd,
       CASE WHEN bronze_usd > 0 THEN abs(bronze_usd - gold_usd) / bronze_usd * 100.0 END AS diff_pct,
       CASE WHEN NOT bronze_usd > 0 THEN 'SKIPPED'
            WHEN abs(bronze_usd - gold_usd) / bronze_usd * 100.0 > 1.0 THEN 'WARN' ELSE 'OK' END AS status
FROM t
