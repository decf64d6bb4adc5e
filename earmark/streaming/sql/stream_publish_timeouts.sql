-- uses: served_runs
SELECT r.run_id, user_id, requested_at + INTERVAL 3600 SECOND AS deadline, count(DISTINCT receipt_id) AS attempts,
    last(status ORDER BY sent_at, receipt_id) AS last_status
FROM served_runs r
LEFT JOIN publish_receipts p
    ON p.run_id = r.run_id AND sent_at BETWEEN requested_at AND requested_at + INTERVAL 3600 SECOND
GROUP BY r.run_id, user_id, requested_at
HAVING count(*) FILTER (step = 'add' AND status IN (200, 201)) = 0
