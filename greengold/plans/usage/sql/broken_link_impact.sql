WITH checks AS (
    SELECT url, is_pdf FROM pdf_url WHERE is_pdf IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY last_checked DESC NULLS LAST, is_pdf DESC) = 1
),
links AS (
    SELECT lower(doi) AS article, best_oa_location.url_for_pdf AS url, true AS is_best FROM api_live
    UNION ALL
    SELECT lower(doi), unnest(oa_locations).url_for_pdf, false FROM api_live
)
SELECT
    article AS doi,
    count(DISTINCT url) AS num_links,
    count(DISTINCT url) FILTER (NOT is_pdf) AS num_broken,
    bool_or(is_best AND is_pdf IS FALSE) AS best_broken,
    min(url) FILTER (is_pdf IS NOT FALSE) AS fallback_url,
    (SELECT count(*) FROM {{parse_requests}} asked WHERE lower(asked.doi) = article) AS requests
FROM links LEFT JOIN checks USING (url)
WHERE article IS NOT NULL
GROUP BY article
HAVING num_broken > 0
