WITH articles AS (SELECT scrape_updated, try_cast(response_jsonb AS JSON) AS doc FROM pub),
names AS (
    SELECT
        scrape_updated,
        doc ->> '$.publisher' AS publisher,
        doc ->> '$.oa_status' AS oa_status,
        unnest([24, 72, 168, 336])::BIGINT AS interval_hours
    FROM articles
    WHERE scrape_updated > TIMESTAMP '2024-01-17'
        AND json_type(doc, '$.publisher') = 'VARCHAR'
        AND json_type(doc, '$.oa_status') = 'VARCHAR'
)
SELECT
    TIMESTAMP '2024-01-31' AS time,
    scrape_group AS publisher,
    interval_hours,
    oa_status,
    count(*) FILTER (scrape_updated > TIMESTAMP '2024-01-31' - to_hours(interval_hours)) AS count
FROM names JOIN {{scrape_groups}} USING (publisher)
WHERE scrape_group IS NOT NULL
GROUP BY ALL
