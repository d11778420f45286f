WITH pages AS (
    SELECT endpoint_id, scrape_updated > TIMESTAMP '2024-01-30 16:00:00' AS recent, if(error != '', 1, 0) AS failed
    FROM page_new
    WHERE scrape_updated > TIMESTAMP '2024-01-17' AND endpoint_id IS NOT NULL
)
SELECT
    endpoint_id,
    count(*) FILTER (recent) AS recent_pages,
    count(*) FILTER (recent AND failed = 1) AS recent_errors,
    count(*) FILTER (NOT recent) AS earlier_pages,
    count(*) FILTER (NOT recent AND failed = 1) AS earlier_errors,
    (avg(failed) FILTER (recent) - avg(failed) FILTER (NOT recent))
        / nullif(sqrt(var_pop(failed) * (1 / recent_pages + 1 / earlier_pages)), 0) AS z_score,
    coalesce(z_score > 3.09, false) AS is_spike
FROM pages
GROUP BY endpoint_id
HAVING count(DISTINCT recent) = 2
