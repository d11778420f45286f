WITH closed AS (
    SELECT lower(doi) FROM api_live
    EXCEPT
    SELECT lower(doi) FROM api_live WHERE oa_status IS DISTINCT FROM 'closed'
),
demand AS (
    SELECT date_trunc('month', day)::DATE AS month, lower(doi) AS doi, count(*) AS requests
    FROM {{parse_requests}}
    WHERE lower(doi) IN (FROM closed)
    GROUP BY ALL
)
SELECT month, (row_number() OVER (PARTITION BY month ORDER BY requests DESC, doi))::INTEGER AS rank, doi, requests
FROM demand
QUALIFY rank <= 100
