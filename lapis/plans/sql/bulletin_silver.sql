-- uses:
-- Typed bulletin rows: textual measures read as plain decimal numbers.
WITH t AS (
  SELECT mes, produto,
         regexp_replace(fob_usd, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS v,
         regexp_replace(volume_m2, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS q,
         regexp_replace(preco_m2_usd, '^[\s\x{00A0}]+|[\s\x{00A0}]+$', '', 'g') AS p
  FROM bulletin_bronze
)
SELECT mes AS period, produto AS product,
       CASE WHEN regexp_full_match(v, '[+-]?[0-9]+(\.[0-9]+)?') THEN v::DOUBLE END AS value_usd,
       CASE WHEN regexp_full_match(q, '[+-]?[0-9]+(\.[0-9]+)?') THEN q::DOUBLE END AS volume_m2,
       CASE WHEN regexp_full_match(p, '[+-]?[0-9]+(\.[0-9]+)?') THEN p::DOUBLE END AS price_m2
FROM t
