-- uses: exports
-- Every dashboard figure for the years 2019 and 2022 and three destinations.
WITH s AS (SELECT * FROM exports WHERE year IN (2019, 2022) AND country IN ('China', 'Itália', 'México') AND product IS NOT NULL),
k AS (SELECT sum(value_usd) AS usd, count(DISTINCT country) AS c, count(DISTINCT product) AS p, count(DISTINCT state) AS s, count(*) AS n FROM s HAVING count(*) > 0),
top AS (SELECT country, sum(value_usd) AS v, row_number() OVER (ORDER BY sum(value_usd) DESC, country) AS place FROM s GROUP BY country)
SELECT 'total_usd' AS figure, NULL::VARCHAR AS item, NULL::INTEGER AS month, usd::DOUBLE AS value FROM k
UNION ALL SELECT 'n_countries', NULL, NULL, c FROM k
UNION ALL SELECT 'n_products', NULL, NULL, p FROM k
UNION ALL SELECT 'n_states', NULL, NULL, s FROM k
UNION ALL SELECT 'n_rows', NULL, NULL, n FROM k
UNION ALL SELECT 'monthly_trend', period, NULL, sum(value_usd) FROM s GROUP BY period
UNION ALL SELECT 'top_countries', country, NULL, v FROM top WHERE place <= 10
UNION ALL SELECT 'product_mix', product, NULL, sum(value_usd) FROM s GROUP BY product
UNION ALL SELECT 'state_breakdown', state, NULL, sum(value_usd) FROM s WHERE state IS NOT NULL GROUP BY state
UNION ALL SELECT 'top_country_heatmap', top.country, m.m::INTEGER, coalesce((SELECT sum(value_usd) FROM s WHERE s.country = top.country AND s.month = m.m), 0)
  FROM top, range(1, 13) AS m(m) WHERE place <= 8
UNION ALL SELECT 'compare_years', country, NULL, sum(CASE year WHEN 2022 THEN value_usd ELSE -value_usd END) FROM exports WHERE year IN (2019, 2022) GROUP BY country
