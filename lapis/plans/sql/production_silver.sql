-- uses:
-- Production per year and substance.
SELECT ano::INTEGER AS year, substancia AS substance, sum(producao_ton::DOUBLE) AS tonnes,
       sum(valor_brl::DOUBLE) AS value_local, avg(preco_medio_ton::DOUBLE) AS avg_price
FROM production_bronze GROUP BY ALL
