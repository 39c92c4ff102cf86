-- uses: ranking, vulnerability
-- Leading destinations of the latest scored year, for group sizes 8 and 12.
WITH s AS (SELECT unnest([8, 12]) AS n),
k AS (
  SELECT s.n, r.* FROM ranking r, s
  WHERE r.year = (SELECT max(year) FROM vulnerability) AND r.rank <= s.n
)
SELECT n::INTEGER AS n, country, continent, value_usd, pct_total, rank,
       sum(value_usd) OVER (PARTITION BY n, continent) AS continent_usd,
       value_usd / nullif(sum(value_usd) OVER (PARTITION BY n), 0) AS group_share
FROM k
