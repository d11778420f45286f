SELECT
    TIMESTAMP '2024-01-31' AS time,
    count(*) / 8 AS pages_scraped_per_hour,
    sum((coalesce(error, '') != '' AND NOT regexp_matches(error, '(?s)status.code=403'))::INTEGER) / 8
        AS errors_per_hour,
    errors_per_hour / greatest(pages_scraped_per_hour, 1) AS error_rate
FROM page_new
WHERE scrape_updated > TIMESTAMP '2024-01-30 16:00:00'
