-- uses:
-- Responses answering 200 that do not decode in their feed's shape.
WITH p AS (
  SELECT payload_id, run_id, feed, attempt, body, coalesce(json_valid(body), false) AS valid
  FROM landed_payloads WHERE status = 200
), k AS (
  SELECT *, CASE WHEN valid THEN json_type(body) END AS kind,
         CASE WHEN valid AND json_type(body) = 'ARRAY' THEN json_array_length(body) END AS n,
         CASE WHEN valid THEN json_extract(body, '$.data.list') END AS lst
  FROM p
)
SELECT payload_id, run_id, feed, attempt,
  CASE feed
    WHEN 'comex' THEN CASE WHEN NOT valid THEN 'MALFORMED'
                           WHEN NOT coalesce(json_type(lst) = 'ARRAY' AND json_array_length(lst) > 0, false) THEN 'EMPTY' END
    WHEN 'bcb' THEN CASE WHEN NOT valid THEN 'MALFORMED' WHEN NOT coalesce(n > 0, false) THEN 'EMPTY' END
    WHEN 'ibge' THEN CASE WHEN NOT valid THEN 'MALFORMED' WHEN NOT coalesce(n >= 2, false) THEN 'EMPTY' END
    WHEN 'anm' THEN CASE WHEN NOT coalesce(contains(lower(body), '<table'), false) THEN 'EMPTY' END
  END AS reason
FROM k WHERE reason IS NOT NULL
