-- uses: slice_exports
-- Headline figures of the default slice.
SELECT sum(value_usd) AS total_usd, count(DISTINCT country)::BIGINT AS n_countries,
       count(DISTINCT product)::BIGINT AS n_products, count(DISTINCT state)::BIGINT AS n_states,
       count(*)::BIGINT AS n_rows
FROM slice_exports HAVING count(*) > 0
