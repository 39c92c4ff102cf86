-- uses: vulnerability
-- Latest score and its change from the previous year.
WITH r AS (
  SELECT year, score, risk_level, lag(score, 1, 0.0) OVER (ORDER BY year) AS previous_score,
         row_number() OVER (ORDER BY year DESC) AS rn
  FROM vulnerability
)
SELECT year, score, risk_level, previous_score, score - previous_score AS delta FROM r WHERE rn = 1
