WITH spans AS (SELECT unnest([2, 48])::BIGINT AS interval_hours),
cutoffs AS (SELECT *, TIMESTAMP '2024-01-31' - to_hours(interval_hours) AS cutoff FROM spans)
SELECT
    TIMESTAMP '2024-01-31' AS time,
    interval_hours,
    count(work.id) FILTER (started IS NULL) AS updated,
    count(pub.id) FILTER (last_changed_date > cutoff) AS changed
FROM cutoffs
LEFT JOIN work_queues work ON queue_name = 'pub_queue' AND finished > cutoff
LEFT JOIN pub ON pub.id = work.id
GROUP BY interval_hours
