-- uses: opportunities
-- Counts of scored rows for every status.
SELECT count(*)::BIGINT AS n_markets,
       count(*) FILTER (WHERE status = 'UNEXPLORED')::BIGINT AS n_unexplored,
       count(*) FILTER (WHERE status = 'UNDEREXPLORED')::BIGINT AS n_underexplored
FROM opportunities
