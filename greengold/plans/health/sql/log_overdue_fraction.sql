SELECT TIMESTAMP '2024-01-31' AS time, nullif(avg(if(priority > 1, 1, 0)), 0) AS fraction
FROM work_queues
WHERE queue_name = 'pub_refresh_queue'
