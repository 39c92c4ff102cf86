-- uses:
-- Per run, the lowest trade attempt answering 200 with a non-empty data.list.
WITH c AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN json_extract(body, '$.data.list') END AS lst
  FROM landed_payloads WHERE feed = 'comex'
), ok AS (
  SELECT * FROM c
  WHERE status = 200 AND json_type(lst) = 'ARRAY' AND json_array_length(lst) > 0
)
SELECT * FROM ok QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id)
