-- uses: production_silver
-- Production per year and substance beside that of the calendar year before.
SELECT p.year, p.substance, p.tonnes, p.value_local,
       p.tonnes - b.tonnes AS tonnes_change,
       round((p.tonnes - b.tonnes) * 100 / nullif(b.tonnes, 0), 2) AS tonnes_pct,
       p.value_local - b.value_local AS value_change,
       round((p.value_local - b.value_local) * 100 / nullif(b.value_local, 0), 2) AS value_pct
FROM production_silver p
LEFT JOIN production_silver b ON b.year = p.year - 1 AND b.substance IS NOT DISTINCT FROM p.substance
