-- uses: served_runs
SELECT r.run_id, user_id, date_trunc('week', requested_at)::DATE AS monday,
    (epoch_us(min(sent_at)) - epoch_us(requested_at)) / 1e6 AS seconds
FROM served_runs r
LEFT JOIN publish_receipts p ON p.run_id = r.run_id AND step = 'add' AND status IN (200, 201)
GROUP BY r.run_id, user_id, requested_at
