-- uses: annual_totals
-- Yearly totals of records as often as their fullest batch holds them, at the last landed quote of each day.
WITH n AS (SELECT * EXCLUDE (source, ingested_at), count(*) AS n FROM trade_bronze GROUP BY ALL),
k AS (SELECT * EXCLUDE (batch_id, n), max(n) AS n FROM n GROUP BY ALL),
t AS (SELECT k.*, metricFOB::DOUBLE / metricKG AS p FROM k, range(k.n) WHERE ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0),
s AS (SELECT ncmCode, avg(p) AS m, stddev_samp(p) AS d FROM t GROUP BY ncmCode),
v AS (
  SELECT year, year::VARCHAR || '-' || lpad(month::VARCHAR, 2, '0') AS period, CASE WHEN d > 0 AND abs(p - m) > 3 * d THEN m * metricKG ELSE metricFOB END AS usd
  FROM t JOIN s USING (ncmCode)
),
q AS (SELECT data, usd_brl FROM fx_bronze WHERE usd_brl IS NOT NULL AND NOT isnan(usd_brl) QUALIFY row_number() OVER (PARTITION BY data ORDER BY ingested_at DESC, batch_id DESC) = 1),
f AS (SELECT strftime(data, '%Y-%m') AS period, avg(usd_brl) AS rate FROM q GROUP BY 1),
y AS (SELECT year::INTEGER AS year, sum(usd) AS usd, sum(usd * coalesce(rate, (SELECT avg(rate) FROM f))) AS local FROM v LEFT JOIN f USING (period) GROUP BY year)
SELECT year, total_usd AS published_usd, usd AS settled_usd, total_local AS published_local, local AS settled_local
FROM annual_totals JOIN y USING (year)
