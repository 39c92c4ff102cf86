-- uses: trade_payload_choice, fx_payload_choice, industry_payload_choice, production_payload_choice, ingest_trade_feed, ingest_fx_feed, ingest_industry_feed, ingest_production_feed
-- Per run and feed: chosen attempt, landed rows and outcome.
WITH pairs AS (SELECT DISTINCT run_id, feed FROM landed_payloads),
ch AS (
  SELECT run_id, 'comex' AS feed, attempt FROM trade_payload_choice
  UNION ALL SELECT run_id, 'bcb', attempt FROM fx_payload_choice
  UNION ALL SELECT run_id, 'ibge', attempt FROM industry_payload_choice
  UNION ALL SELECT run_id, 'anm', attempt FROM production_payload_choice
), n AS (
  SELECT batch_id AS run_id, 'comex' AS feed, count(*) AS n FROM ingest_trade_feed GROUP BY 1
  UNION ALL SELECT batch_id, 'bcb', count(*) FROM ingest_fx_feed GROUP BY 1
  UNION ALL SELECT batch_id, 'ibge', count(*) FROM ingest_industry_feed GROUP BY 1
  UNION ALL SELECT batch_id, 'anm', count(*) FROM ingest_production_feed GROUP BY 1
)
SELECT p.run_id, p.feed, ch.attempt::INTEGER AS chosen_attempt, coalesce(n.n, 0)::BIGINT AS rows_landed,
       CASE WHEN ch.attempt IS NOT NULL THEN 'LANDED' ELSE 'FAILED' END AS outcome
FROM pairs p LEFT JOIN ch USING (run_id, feed) LEFT JOIN n USING (run_id, feed)
