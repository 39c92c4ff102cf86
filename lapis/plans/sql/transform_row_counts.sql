-- uses: trade_silver, fx_silver, production_silver, bulletin_silver, exports, annual_totals, ranking, product_prices, hhi_destination, hhi_product, seasonality, vulnerability, presence, opportunities, appreciation, upgrading, reconcile_totals
-- Row count of every table the transform publishes; price tables only when there are bulletin rows.
WITH c AS (
  SELECT 'trade' AS table_name, count(*) AS row_count FROM trade_silver
  UNION ALL SELECT 'fx_monthly', count(*) FROM fx_silver
  UNION ALL SELECT 'production', count(*) FROM production_silver
  UNION ALL SELECT 'bulletin', count(*) FROM bulletin_silver
  UNION ALL SELECT 'exports', count(*) FROM exports
  UNION ALL SELECT 'annual_totals', count(*) FROM annual_totals
  UNION ALL SELECT 'ranking', count(*) FROM ranking
  UNION ALL SELECT 'prices', count(*) FROM product_prices
  UNION ALL SELECT 'hhi_destination', count(*) FROM hhi_destination
  UNION ALL SELECT 'hhi_product', count(*) FROM hhi_product
  UNION ALL SELECT 'seasonality', count(*) FROM seasonality
  UNION ALL SELECT 'vulnerability', count(*) FROM vulnerability
  UNION ALL SELECT 'presence', count(*) FROM presence
  UNION ALL SELECT 'opportunities', count(*) FROM opportunities
  UNION ALL SELECT 'appreciation', count(*) FROM appreciation
  UNION ALL SELECT 'upgrading', count(*) FROM upgrading
  UNION ALL SELECT 'reconciliation', count(*) FROM reconcile_totals
)
SELECT table_name, row_count::BIGINT AS row_count FROM c
WHERE table_name NOT IN ('prices', 'appreciation', 'upgrading') OR EXISTS (SELECT 1 FROM bulletin_bronze)
