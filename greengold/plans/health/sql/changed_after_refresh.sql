SELECT id, max(finished) AS finished, count(*) AS recomputations, last_changed_date
FROM work_queues JOIN pub USING (id)
WHERE queue_name = 'pub_queue'
    AND work_queues.finished > TIMESTAMP '2024-01-29'
    AND last_changed_date > TIMESTAMP '2024-01-29'
GROUP BY id, last_changed_date
