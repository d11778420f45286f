SELECT
    TIMESTAMP '2024-01-31' AS time,
    endpoint_id,
    count(*) / 8 AS pages_scraped_per_hour,
    count(nullif(error, '')) / 8 AS errors_per_hour,
    errors_per_hour / greatest(pages_scraped_per_hour, 1) AS error_rate
FROM page_new
WHERE scrape_updated > TIMESTAMP '2024-01-30 16:00:00'
GROUP BY endpoint_id
HAVING errors_per_hour > 0
