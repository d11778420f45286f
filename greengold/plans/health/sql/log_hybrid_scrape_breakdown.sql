WITH articles AS (SELECT *, try_cast(response_jsonb AS JSON) -> '$.oa_status' AS status FROM pub),
findings AS (
    SELECT
        unnest([2, 8])::BIGINT AS interval_hours,
        scrape_updated,
        scrape_evidence,
        scrape_license,
        CASE WHEN json_type(status) = 'VARCHAR' THEN status ->> '$' END AS oa_status,
        (scrape_pdf_url IS NOT NULL)::VARCHAR AS has_pdf,
        (scrape_metadata_url IS NOT NULL)::VARCHAR AS has_metadata_url
    FROM articles
)
SELECT TIMESTAMP '2024-01-31' AS time, interval_hours, dimension, value, count(*) AS count
FROM findings
UNPIVOT INCLUDE NULLS (value FOR dimension IN (scrape_evidence, scrape_license, oa_status, has_pdf, has_metadata_url))
WHERE scrape_updated > TIMESTAMP '2024-01-31' - to_hours(interval_hours)
GROUP BY ALL
