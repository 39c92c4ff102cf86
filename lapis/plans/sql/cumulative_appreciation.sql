-- uses: slice_price_metrics
-- Mean price of the first and last month of the slice and the change.
WITH p AS (SELECT period, avg(price_m2) AS p FROM slice_price_metrics GROUP BY period),
a AS (
  SELECT min(period) AS first_period, max(period) AS last_period,
         (SELECT p FROM p WHERE period = (SELECT min(period) FROM p)) AS price_first,
         (SELECT p FROM p WHERE period = (SELECT max(period) FROM p)) AS price_last
  FROM p
)
SELECT first_period, last_period, price_first, price_last,
       CASE WHEN price_first IS NULL OR price_last IS NULL THEN NULL
            WHEN price_first = 0 THEN 0.0
            ELSE (price_last - price_first) / price_first * 100.0 END AS change_pct
FROM a WHERE first_period IS NOT NULL
