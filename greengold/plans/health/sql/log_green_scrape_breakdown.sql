WITH findings AS (
    SELECT
        unnest([2, 8])::BIGINT AS interval_hours,
        scrape_updated,
        scrape_version,
        scrape_license,
        (scrape_pdf_url IS NOT NULL)::VARCHAR AS has_pdf,
        (scrape_metadata_url IS NOT NULL)::VARCHAR AS has_metadata_url
    FROM page_new
)
SELECT TIMESTAMP '2024-01-31' AS time, interval_hours, dimension, value, count(*) AS count
FROM findings UNPIVOT INCLUDE NULLS (value FOR dimension IN (scrape_version, scrape_license, has_pdf, has_metadata_url))
WHERE scrape_updated > TIMESTAMP '2024-01-31' - to_hours(interval_hours)
GROUP BY ALL
