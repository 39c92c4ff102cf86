-- uses:
-- Per run, the lowest industrial-statistics attempt answering 200 with two or more elements.
WITH c AS (
  SELECT *, CASE WHEN coalesce(json_valid(body), false) THEN body END AS js FROM landed_payloads WHERE feed = 'ibge'
)
SELECT * FROM c
WHERE status = 200 AND json_type(js) = 'ARRAY' AND json_array_length(js) >= 2
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id)
