-- uses: trade_silver, fx_silver
-- Trade months converted at the fallback rate.
SELECT t.period, (SELECT avg(avg_rate) FROM fx_silver) AS fallback_rate, count(*)::BIGINT AS n_rows
FROM trade_silver t
WHERE t.period NOT IN (SELECT period FROM fx_silver WHERE avg_rate IS NOT NULL)
GROUP BY t.period
