WITH sizes(job, num_rows) AS (
    SELECT 'log_license_proportion', count(*) FROM {{log_license_proportion}}
    UNION ALL
    SELECT 'log_articles_by_status_version', count(*) FROM {{log_articles_by_status_version}}
    UNION ALL
    SELECT 'log_proxy_request_rate', count(*) FROM {{log_proxy_request_rate}}
    UNION ALL
    SELECT 'log_green_scrape_rate', count(*) FROM {{log_green_scrape_rate}}
    UNION ALL
    SELECT 'log_green_scrape_by_endpoint', count(*) FROM {{log_green_scrape_by_endpoint}}
    UNION ALL
    SELECT 'log_green_scrape_breakdown', count(*) FROM {{log_green_scrape_breakdown}}
    UNION ALL
    SELECT 'log_hybrid_scrape_breakdown', count(*) FROM {{log_hybrid_scrape_breakdown}}
    UNION ALL
    SELECT 'log_hybrid_status_by_publisher', count(*) FROM {{log_hybrid_status_by_publisher}}
    UNION ALL
    SELECT 'log_next_feed_size', count(*) FROM {{log_next_feed_size}}
    UNION ALL
    SELECT 'refresh_priority_histogram', count(*) FROM {{refresh_priority_histogram}}
    UNION ALL
    SELECT 'queue_throughput', count(*) FROM {{queue_throughput}}
    UNION ALL
    SELECT 'log_overdue_fraction', count(*) FROM {{log_overdue_fraction}}
    UNION ALL
    SELECT 'log_status_transitions', count(*) FROM {{log_status_transitions}}
    UNION ALL
    SELECT 'log_volatility', count(*) FROM {{log_volatility}}
    UNION ALL
    SELECT 'log_pdf_validity', count(*) FROM {{log_pdf_validity}}
)
SELECT job, TIMESTAMP '2024-01-31' AS time, num_rows FROM sizes
