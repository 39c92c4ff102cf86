-- uses: slice_price_metrics
-- Volume per month and category of the slice.
SELECT period, category, coalesce(sum(volume_m2), 0.0) AS volume_m2 FROM slice_price_metrics GROUP BY ALL
