-- uses: bulletin_silver
-- Monthly volume, value and ratio-of-sums price per product.
SELECT period, product, sum(volume_m2) AS volume_m2, sum(value_usd) AS value_usd,
       sum(value_usd) / nullif(sum(volume_m2), 0) AS price_m2
FROM bulletin_silver GROUP BY ALL
