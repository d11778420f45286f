WITH listed AS (SELECT DISTINCT doi, unnest(oa_locations).endpoint_id AS endpoint FROM api_live WHERE doi IS NOT NULL),
holdings AS (SELECT *, count(*) OVER (PARTITION BY endpoint) AS size FROM listed)
SELECT
    a.endpoint AS endpoint_a,
    b.endpoint AS endpoint_b,
    count(*) AS num_shared,
    a.size AS num_a,
    b.size AS num_b,
    count(*) / (a.size + b.size - count(*)) AS jaccard
FROM holdings a JOIN holdings b ON a.doi = b.doi AND a.endpoint < b.endpoint
GROUP BY a.endpoint, b.endpoint, a.size, b.size
