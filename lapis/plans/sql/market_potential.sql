-- uses: opportunities
-- Reachable potential beside presence, and the gap.
SELECT market, matched_country, size_bn * 0.08 AS potential_bn, presence_bn,
       size_bn * 0.08 - presence_bn AS gap_bn
FROM opportunities
