SELECT priority, count(*) AS count FROM work_queues WHERE queue_name = 'pub_refresh_queue' GROUP BY priority
