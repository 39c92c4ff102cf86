-- uses: product_prices
-- Category and change against the price twelve rows earlier, per product.
WITH b AS (
  SELECT *, lag(price_m2, 12) OVER (PARTITION BY product ORDER BY period) AS base
  FROM product_prices
)
SELECT period, product, volume_m2, value_usd, price_m2,
       CASE WHEN coalesce(contains(lower(product), 'bruto') OR contains(lower(product), 'raw')
                          OR contains(lower(product), 'bloco'), false) THEN 'RAW' ELSE 'PROCESSED' END AS category,
       price_m2 - base AS yoy_abs,
       round((price_m2 - base) * 100.0 / nullif(base, 0), 2) AS yoy_pct
FROM b
