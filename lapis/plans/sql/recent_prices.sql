-- uses: product_prices
-- Twenty most recent prices with positive volume.
SELECT row_number() OVER (ORDER BY period DESC, product ASC NULLS LAST)::BIGINT AS position, period, product, price_m2
FROM product_prices WHERE volume_m2 > 0
ORDER BY period DESC, product ASC NULLS LAST LIMIT 20
