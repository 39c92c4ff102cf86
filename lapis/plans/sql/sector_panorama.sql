-- uses: annual_totals, vulnerability, fx_silver, production_silver, product_prices, ingest_industry_feed, industry_silver
-- Five sources side by side, for every year that exports, production, bulletins or statistics have.
WITH last AS (SELECT batch_id FROM ingest_industry_feed ORDER BY ingested_at DESC, batch_id DESC LIMIT 1),
l AS (
  SELECT CASE WHEN regexp_full_match(trim(D1N), '[0-9]{4}') THEN trim(D1N)::INTEGER END AS year, max(CASE WHEN D2N = 'Pessoal ocupado' AND regexp_full_match(trim(V), '[+-]?[0-9]+(\.[0-9]+)?') THEN trim(V)::DOUBLE END) AS employees
  FROM ingest_industry_feed WHERE batch_id = (SELECT batch_id FROM last) GROUP BY 1
),
f AS (SELECT left(period, 4)::INTEGER AS year, avg(avg_rate) AS rate FROM fx_silver GROUP BY 1),
p AS (SELECT year, sum(tonnes) AS tonnes FROM production_silver GROUP BY year),
b AS (SELECT left(period, 4)::INTEGER AS year, sum(value_usd) AS usd FROM product_prices GROUP BY 1),
y AS (SELECT year FROM annual_totals UNION SELECT year FROM p UNION SELECT year FROM b UNION SELECT year FROM l)
SELECT y.year, total_usd AS exports_usd, total_tonnes AS exports_tonnes, score, rate AS avg_rate, tonnes AS production_tonnes,
       total_tonnes / nullif(tonnes, 0) AS export_ratio, usd AS bulletin_usd, employees
FROM y LEFT JOIN annual_totals a USING (year) LEFT JOIN vulnerability x USING (year) LEFT JOIN f USING (year)
LEFT JOIN p USING (year) LEFT JOIN b USING (year) LEFT JOIN l USING (year)
WHERE y.year IS NOT NULL
