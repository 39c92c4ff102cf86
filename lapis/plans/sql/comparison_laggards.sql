-- uses: compare_years
-- Fifteen lowest percent changes per dimension.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dim ORDER BY change_pct ASC, dim_value ASC NULLS LAST)::BIGINT AS rank
  FROM compare_years
)
SELECT dim, dim_value, change_pct, change_pct < 0 AS falling, rank FROM r WHERE rank <= 15
