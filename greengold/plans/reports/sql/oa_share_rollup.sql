WITH articles AS (
    SELECT
        coalesce(report_group, 'other') AS publisher,
        coalesce(year, 'null') AS year,
        (is_oa IS TRUE)::INTEGER AS is_open,
        (best_oa_location.license IS NOT NULL)::INTEGER AS is_licensed,
        unnest(['publisher_year', 'publisher', 'year', 'total']) AS level
    FROM {{articles_with_report_group}}
)
SELECT
    level,
    CASE WHEN level LIKE 'publisher%' THEN publisher END AS publisher,
    CASE WHEN level LIKE '%year' THEN year END AS year,
    count(*) AS num_articles,
    avg(is_open) AS oa_share,
    avg(is_licensed) AS license_share
FROM articles
GROUP BY ALL
