-- uses:
-- Rows and landing times per bronze table and batch.
WITH u AS (
  SELECT 'trade_bronze' AS source_table, batch_id, ingested_at FROM trade_bronze
  UNION ALL SELECT 'fx_bronze', batch_id, ingested_at FROM fx_bronze
  UNION ALL SELECT 'production_bronze', batch_id, ingested_at FROM production_bronze
  UNION ALL SELECT 'bulletin_bronze', batch_id, ingested_at FROM bulletin_bronze
)
SELECT source_table, batch_id, count(*)::BIGINT AS row_count, min(ingested_at) AS first_ingested,
       max(ingested_at) AS last_ingested
FROM u GROUP BY ALL
