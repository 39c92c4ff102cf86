-- uses: trade_payload_choice
-- Bronze trade rows from the chosen trade responses, stone chapters only.
WITH e AS (SELECT run_id, fetched_at, unnest(json_extract(lst, '$[*]')) AS r FROM trade_payload_choice),
f AS (
  SELECT run_id, fetched_at,
         json_extract_string(r, '$.year') AS year, json_extract_string(r, '$.month') AS month,
         json_extract_string(r, '$.countryCode') AS countryCode, json_extract_string(r, '$.countryName') AS countryName,
         json_extract_string(r, '$.continent') AS continent, json_extract_string(r, '$.ncmCode') AS ncmCode,
         json_extract_string(r, '$.ncmDesc') AS ncmDesc, json_extract_string(r, '$.state') AS state,
         json_extract_string(r, '$.metricFOB') AS metricFOB, json_extract_string(r, '$.metricKG') AS metricKG
  FROM e
)
SELECT run_id AS batch_id,
       CASE WHEN regexp_full_match(trim(year), '[+-]?[0-9]+') THEN TRY_CAST(trim(year) AS BIGINT) END AS year,
       CASE WHEN regexp_full_match(trim(month), '[+-]?[0-9]+') THEN TRY_CAST(trim(month) AS BIGINT) END AS month,
       countryCode, countryName, continent, ncmCode, ncmDesc, state,
       CASE WHEN regexp_full_match(trim(metricFOB), '[+-]?[0-9]+') THEN TRY_CAST(trim(metricFOB) AS BIGINT) END AS metricFOB,
       CASE WHEN regexp_full_match(trim(metricKG), '[+-]?[0-9]+') THEN TRY_CAST(trim(metricKG) AS BIGINT) END AS metricKG,
       'comex' AS source, fetched_at AS ingested_at
FROM f
WHERE ncmCode LIKE '6801%' OR ncmCode LIKE '6802%' OR ncmCode LIKE '6803%'
   OR ncmCode LIKE '6804%' OR ncmCode LIKE '6809%' OR ncmCode LIKE '6810%'
