SELECT
    queue_name,
    count(*) AS num_rows,
    count(*) FILTER (started IS NOT NULL) AS num_claimed,
    count(*) FILTER (started < TIMESTAMP '2024-01-30 16:00:00') AS num_stale,
    count(*) - count(finished) AS num_never_finished,
    min(started) AS oldest_claim
FROM work_queues
GROUP BY queue_name
