-- uses:
-- Rows of the most recently landed trade batch.
SELECT * FROM trade_bronze
WHERE batch_id = (SELECT batch_id FROM trade_bronze ORDER BY ingested_at DESC, batch_id DESC LIMIT 1)
