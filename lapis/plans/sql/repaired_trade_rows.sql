-- uses: trade_repair
-- Silver rows whose value the repair replaced.
SELECT year::INTEGER AS year, month::INTEGER AS month, countryCode AS country_code, state,
       ncmCode AS product_code, metricKG::DOUBLE AS weight_kg, metricFOB::DOUBLE AS value_before,
       mean_price * metricKG::DOUBLE AS value_after, mean_price, sd_price
FROM trade_repair WHERE is_outlier
