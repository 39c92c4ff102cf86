-- uses:
-- Mean dollar rate per calendar month over every landed quote row.
SELECT strftime(data, '%Y-%m') AS period,
       avg(CASE WHEN isnan(usd_brl) THEN NULL ELSE usd_brl END) AS avg_rate
FROM fx_bronze WHERE data IS NOT NULL
GROUP BY 1
