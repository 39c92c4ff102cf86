-- uses: exports
-- Choosable values of each filter in order, with the default selection.
WITH v AS (
  SELECT 'year' AS dim, year::VARCHAR AS value, year::DOUBLE AS num FROM (SELECT DISTINCT year FROM exports)
  UNION ALL SELECT 'country', country, NULL FROM (SELECT DISTINCT country FROM exports)
  UNION ALL SELECT 'product', product, NULL FROM (SELECT DISTINCT product FROM exports)
  UNION ALL SELECT 'state', state, NULL FROM (SELECT DISTINCT state FROM exports)
), p AS (
  SELECT dim, value,
         row_number() OVER (PARTITION BY dim ORDER BY num ASC NULLS LAST, value ASC NULLS LAST)::BIGINT AS position,
         count(value) OVER (PARTITION BY dim) AS n
  FROM v
)
SELECT dim, value, position,
       value IS NOT NULL AND CASE dim WHEN 'year' THEN position > n - 3
                                      WHEN 'country' THEN position <= 5 ELSE true END AS default_selected
FROM p
