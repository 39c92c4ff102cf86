-- uses:
-- Data rows of every extracted bulletin table.
WITH r AS (
  SELECT batch_id, month, unnest(cells) AS row, generate_subscripts(cells, 1) AS pos FROM bulletin_cells
)
SELECT batch_id, month AS mes, row[1] AS produto, row[2] AS fob_usd, row[3] AS volume_m2, row[4] AS preco_m2_usd,
       'centrorochas' AS source
FROM r WHERE pos > 1 AND coalesce(len(row), -1) >= 4
