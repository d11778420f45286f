WITH measured AS (
    SELECT unnest(['pub_refresh_queue', 'pub_queue', 'page_green_scrape_queue', 'pdf_url_check_queue']) AS queue_name
)
SELECT
    queue_name,
    count(*) FILTER (finished > TIMESTAMP '2024-01-30 16:00:00') AS num_finished,
    num_finished / 8 AS per_hour
FROM measured LEFT JOIN work_queues USING (queue_name)
GROUP BY queue_name
