-- uses: trade_valid, unit_price_stats
-- Valid bronze rows with their code's statistics and the repaired value.
SELECT v.*, s.mean_price, s.sd_price,
       (s.sd_price IS NOT NULL AND (v.metricFOB::DOUBLE / v.metricKG::DOUBLE > s.upper_bound
                                   OR v.metricFOB::DOUBLE / v.metricKG::DOUBLE < s.lower_bound)) AS is_outlier
FROM trade_valid v LEFT JOIN unit_price_stats s ON v.ncmCode = s.product_code
