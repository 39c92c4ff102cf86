-- uses: ingest_all_feeds
-- Bronze rows finally present per run and feed.
SELECT run_id, feed, rows_landed FROM ingest_all_feeds
