-- uses: compare_years
-- Totals of the two compared years.
WITH t AS (
  SELECT coalesce(sum(value_base), 0.0) AS total_base, coalesce(sum(value_target), 0.0) AS total_target
  FROM compare_years WHERE dim = 'country'
)
SELECT total_base, total_target, total_target - total_base AS change_abs,
       CASE WHEN total_base > 0 THEN (total_target - total_base) / total_base * 100.0 ELSE 0.0 END AS change_pct
FROM t
