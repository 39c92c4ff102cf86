-- uses: trade_repair
-- Silver trade rows: typed, renamed, outliers repaired.
SELECT year::INTEGER AS year, month::INTEGER AS month,
       year::VARCHAR || '-' || lpad(month::VARCHAR, 2, '0') AS period,
       countryCode AS country_code, countryName AS country, continent,
       ncmCode AS product_code, ncmDesc AS product, state,
       CASE WHEN coalesce(is_outlier, false) THEN mean_price * metricKG::DOUBLE ELSE metricFOB::DOUBLE END AS value_usd,
       metricKG::DOUBLE AS weight_kg
FROM trade_repair
