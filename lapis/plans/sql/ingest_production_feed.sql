-- uses: production_payload_choice
-- Rows of the first HTML table of the chosen production pages.
WITH t AS (
  SELECT run_id, fetched_at, regexp_extract(body, '(?is)<table\b.*?(?:</table\s*>|\z)', 0) AS tbl
  FROM production_payload_choice
), r AS (SELECT run_id, fetched_at, unnest(regexp_extract_all(tbl, '(?is)<tr\b[^>]*>(.*?)</tr\s*>', 1)) AS tr FROM t),
c AS (SELECT run_id, fetched_at, regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1) AS td FROM r WHERE len(regexp_extract_all(tr, '(?is)<td\b[^>]*>(.*?)</td\s*>', 1)) > 0),
x AS (
  SELECT run_id, fetched_at, list_transform(td, lambda v: nullif(regexp_replace(
      replace(replace(replace(replace(replace(replace(regexp_replace(v, '(?s)<[^>]*>', '', 'g'),
        '&nbsp;', chr(160)), '&lt;', '<'), '&gt;', '>'), '&quot;', '"'), '&#39;', ''''), '&amp;', '&'),
      '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g'), '')) AS v
  FROM c
)
SELECT run_id AS batch_id,
       CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS ano,
       v[2] AS substancia,
       CASE WHEN regexp_full_match(v[3], '[+-]?[0-9]+') THEN TRY_CAST(v[3] AS BIGINT) END AS producao_ton,
       CASE WHEN regexp_full_match(v[4], '[+-]?[0-9]+') THEN TRY_CAST(v[4] AS BIGINT) END AS valor_brl,
       CASE WHEN regexp_full_match(v[5], '[+-]?[0-9]+') THEN TRY_CAST(v[5] AS BIGINT) END AS preco_medio_ton,
       'anm' AS source, fetched_at AS ingested_at
FROM x
