-- uses: trade_valid
-- Unit-price mean, sample deviation and repair bounds per product code.
SELECT ncmCode AS product_code,
       count(*)::BIGINT AS n_rows,
       avg(metricFOB::DOUBLE / metricKG::DOUBLE) AS mean_price,
       stddev_samp(metricFOB::DOUBLE / metricKG::DOUBLE) AS sd_price,
       avg(metricFOB::DOUBLE / metricKG::DOUBLE) - 3.0 * stddev_samp(metricFOB::DOUBLE / metricKG::DOUBLE) AS lower_bound,
       avg(metricFOB::DOUBLE / metricKG::DOUBLE) + 3.0 * stddev_samp(metricFOB::DOUBLE / metricKG::DOUBLE) AS upper_bound
FROM trade_valid
GROUP BY ncmCode
