-- uses: upgrading
-- Ratio of the latest month.
SELECT period, ratio FROM upgrading WHERE period = (SELECT max(period) FROM upgrading)
