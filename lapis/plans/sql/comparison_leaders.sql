-- uses: compare_years
-- Ten greatest target-year values per dimension.
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY dim ORDER BY value_target DESC, dim_value ASC NULLS LAST)::BIGINT AS rank
  FROM compare_years
)
SELECT dim, dim_value, value_base, value_target, change_pct, rank FROM r WHERE rank <= 10
