-- uses: slice_price_metrics
-- Mean rounded year-over-year change per calendar year of the slice.
SELECT substr(period, 1, 4) AS year, avg(yoy_pct) AS mean_yoy_pct FROM slice_price_metrics GROUP BY 1
