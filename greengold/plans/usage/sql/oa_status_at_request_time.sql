WITH requests AS (SELECT day, time, lower(doi) AS article FROM {{parse_requests}}),
versions AS (
    SELECT lower(doi) AS article, updated, record.oa_status AS status
    FROM api_history
    WHERE doi IS NOT NULL AND updated IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY lower(doi), updated ORDER BY record.json_data DESC NULLS LAST) = 1
)
SELECT day, coalesce(status, 'unknown') AS oa_status, count(*) AS requests, count(DISTINCT r.article) AS num_dois
FROM requests r ASOF LEFT JOIN versions v ON r.article = v.article AND time >= updated
GROUP BY ALL
