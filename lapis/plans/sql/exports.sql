-- uses: trade_silver, fx_silver
-- The exports mart: silver trade by its nine dimensions, converted with the month's rate or the fallback.
WITH summed AS (
  SELECT year, month, period, country, country_code, continent, product_code, product, state,
         sum(value_usd) AS value_usd, sum(weight_kg) AS weight_kg
  FROM trade_silver GROUP BY ALL
), fallback AS (SELECT avg(avg_rate) AS rate FROM fx_silver)
SELECT s.*, coalesce(f.avg_rate, (SELECT rate FROM fallback)) AS fx_rate,
       s.value_usd * coalesce(f.avg_rate, (SELECT rate FROM fallback)) AS value_local
FROM summed s LEFT JOIN fx_silver f ON s.period = f.period
