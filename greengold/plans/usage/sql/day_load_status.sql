WITH calendar AS (SELECT unnest(generate_series(DATE '2019-01-01', DATE '2024-01-29', INTERVAL 1 DAY))::DATE AS day),
running AS (
    SELECT id
    FROM work_queues
    WHERE queue_name = 'log_retrieval_run' AND finished IS NULL AND started > TIMESTAMP '2024-01-30 23:00:00'
)
SELECT
    day,
    count(*) FILTER (delivered_at <= TIMESTAMP '2024-01-31') AS records,
    CASE WHEN day::VARCHAR IN (FROM running) THEN 'in_progress' WHEN records > 0 THEN 'loaded' ELSE 'missing' END
        AS status
FROM calendar LEFT JOIN {{delivered_requests}} USING (day)
GROUP BY day
