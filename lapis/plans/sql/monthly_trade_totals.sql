-- uses: trade_valid
-- Running monthly totals of valid trade rows, before any repair.
SELECT year::VARCHAR || '-' || lpad(month::VARCHAR, 2, '0') AS period,
       sum(metricFOB::DOUBLE) AS raw_value_usd, sum(metricKG::DOUBLE) AS weight_kg, count(*)::BIGINT AS n_rows
FROM trade_valid GROUP BY 1
