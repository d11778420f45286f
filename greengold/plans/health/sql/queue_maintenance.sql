WITH flagged AS (
    SELECT *, started IS NOT NULL AND CASE
        WHEN queue_name IN ('doi_record_queue', 'pubmed_record_queue', 'pmh_record_queue')
            THEN started < TIMESTAMP '2024-01-30 16:00:00'
        ELSE queue_name IN (
            'pub_queue', 'pub_refresh_queue', 'pub_refresh_queue_aux', 'page_green_scrape_queue',
            'pdf_url_check_queue', 'endpoint'
        )
    END AS released
    FROM work_queues
)
SELECT queue_name, id, if(released, NULL, started) AS started, finished, priority, released FROM flagged
