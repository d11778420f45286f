WITH requests AS (
    SELECT
        date_trunc('month', day)::DATE AS month,
        unnest(list_distinct(regexp_extract_all(line, '"email": "([^"]*)"', 1))) AS client_email,
        lower(regexp_extract_all(line, '"doi": "([^"]*)"', 1)[-1]) AS asked
    FROM {{archived_lines}}
    WHERE contains(line, 'logthis:') AND asked IS NOT NULL AND try_strptime(
        regexp_extract(line, '^\d+[ \t]+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1), '%Y-%m-%d %H:%M:%S'
    ) IS NOT NULL
)
SELECT
    month,
    client_email,
    count(*) AS requests,
    count(DISTINCT asked) AS num_dois,
    count(*) FILTER (asked IN (SELECT lower(doi) FROM api_live WHERE is_oa)) AS open_requests,
    count(*) FILTER (asked NOT IN (SELECT lower(doi) FROM api_live WHERE doi IS NOT NULL)) AS unknown_requests
FROM requests
GROUP BY month, client_email
