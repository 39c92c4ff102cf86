-- uses:
-- Per run, the lowest production attempt answering 200 with a table.
SELECT * FROM landed_payloads
WHERE feed = 'anm' AND status = 200 AND coalesce(contains(lower(body), '<table'), false)
QUALIFY attempt = min(attempt) OVER (PARTITION BY run_id)
