SELECT DISTINCT * FROM run_requests WHERE user_id IS NOT NULL
