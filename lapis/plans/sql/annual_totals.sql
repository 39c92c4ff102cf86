-- uses: exports
-- Yearly totals and exact distinct code counts.
SELECT year, sum(value_usd) AS total_usd, sum(value_local) AS total_local,
       sum(weight_kg) / 1000.0 AS total_tonnes,
       count(DISTINCT country_code)::BIGINT AS n_countries,
       count(DISTINCT product_code)::BIGINT AS n_products
FROM exports GROUP BY year
