-- uses:
-- Per run, the lowest rate attempt answering 200 with a non-empty JSON array.
WITH c AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS js FROM landed_payloads WHERE feed = 'bcb'
)
SELECT * FROM c
WHERE status = 200 AND json_type(js) = 'ARRAY' AND json_array_length(js) > 0
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id)
