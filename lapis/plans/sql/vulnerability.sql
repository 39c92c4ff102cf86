-- uses: hhi_destination, hhi_product, seasonality
-- Yearly vulnerability score and level.
WITH j AS (
  SELECT d.year, d.hhi_destination, p.hhi_product, coalesce(s.cv, 0.0) AS seasonality, d.n_countries,
         0.5 * d.hhi_destination + 0.3 * p.hhi_product + 0.2 * least(coalesce(s.cv, 0.0), 1.0) AS raw
  FROM hhi_destination d JOIN hhi_product p ON d.year = p.year LEFT JOIN seasonality s ON d.year = s.year
)
SELECT year, hhi_destination, hhi_product, seasonality, n_countries, round(raw, 4) AS score,
       CASE WHEN raw >= 0.65 THEN 'HIGH' WHEN raw >= 0.35 THEN 'MEDIUM' ELSE 'LOW' END AS risk_level
FROM j
