-- uses: fx_payload_choice
-- Daily quotes from the chosen rate responses; fields by position.
WITH e AS (SELECT run_id, fetched_at, unnest(json_extract(js, '$[*]')) AS q FROM fx_payload_choice),
f AS (
  SELECT run_id, fetched_at,
         json_extract_string(q, '$."' || json_keys(q)[1] || '"') AS day_text,
         json_extract_string(q, '$."' || json_keys(q)[2] || '"') AS rate_text
  FROM e
), r AS (
  SELECT run_id, fetched_at, try_strptime(day_text, '%d/%m/%Y') AS data,
         CASE WHEN regexp_full_match(trim(rate_text), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(trim(rate_text) AS DOUBLE) END AS rate
  FROM f
)
SELECT run_id AS batch_id, data, CASE WHEN isnan(rate) THEN NULL ELSE rate END AS usd_brl,
       'bcb' AS source, fetched_at AS ingested_at
FROM r
