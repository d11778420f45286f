WITH listed AS (SELECT doi, unnest(oa_locations) AS copy FROM api_live WHERE doi IS NOT NULL),
copies AS (SELECT doi, copy.endpoint_id, copy.is_best FROM listed WHERE copy IS NOT NULL),
flagged AS (
    SELECT *, NOT EXISTS (
        FROM copies other WHERE other.doi = copies.doi AND other.endpoint_id IS DISTINCT FROM copies.endpoint_id
    ) AS is_sole
    FROM copies
)
SELECT
    endpoint_id,
    count(DISTINCT doi) AS num_articles,
    count(DISTINCT doi) FILTER (is_best) AS num_best,
    count(DISTINCT doi) FILTER (is_sole) AS num_sole
FROM flagged
WHERE endpoint_id IS NOT NULL
GROUP BY endpoint_id
