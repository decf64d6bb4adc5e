-- uses: run_deliveries
SELECT user_id, monday, CASE WHEN count(run_id) = 0 THEN 'no_run' ELSE 'not_delivered' END AS reason
FROM (
    SELECT user_id, unnest(generate_series(min(monday), max(monday), INTERVAL 7 DAY))::DATE AS monday
    FROM run_deliveries
    GROUP BY user_id
)
LEFT JOIN run_deliveries USING (user_id, monday)
GROUP BY user_id, monday
HAVING count(seconds) = 0
