-- uses: slice_exports
-- Value per month of the default slice.
SELECT year, month, year::VARCHAR || '-' || lpad(month::VARCHAR, 2, '0') AS period, sum(value_usd) AS value_usd
FROM slice_exports GROUP BY year, month
