-- uses:
-- Rows of each trade batch whose record an earlier batch holds.
WITH b AS (SELECT batch_id, max(ingested_at) AS landed_at FROM trade_bronze GROUP BY batch_id),
o AS (SELECT *, row_number() OVER (ORDER BY landed_at, batch_id) AS place FROM b),
r AS (
  SELECT t.*, place, landed_at, min(place) OVER (
    PARTITION BY year, month, countryCode, countryName, continent, ncmCode, ncmDesc, state, metricFOB, metricKG
  ) < place AS known
  FROM trade_bronze t JOIN o USING (batch_id)
)
SELECT batch_id, any_value(landed_at) AS landed_at, count(*)::BIGINT AS n_rows, count(*) FILTER (known)::BIGINT AS n_known,
       coalesce(sum(metricFOB::DOUBLE) FILTER (known AND ncmCode IS NOT NULL AND metricFOB > 0 AND metricKG > 0), 0.0) AS known_usd,
       bool_and(known) AS replay
FROM r GROUP BY batch_id
