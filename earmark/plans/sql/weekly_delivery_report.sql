-- uses: run_deliveries
SELECT monday, count(*) AS runs, count(DISTINCT user_id) AS listeners, count(seconds) AS delivered,
    median(seconds) AS median_seconds, max(seconds) AS max_seconds
FROM run_deliveries
GROUP BY monday
