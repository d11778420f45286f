WITH lists AS (SELECT id, try_cast(response_jsonb AS JSON) -> '$.oa_locations[*]' AS copies FROM pub),
copies AS (SELECT id, generate_subscripts(copies, 1) AS place, unnest(copies) AS copy FROM lists)
SELECT
    copy ->> 'endpoint_id' AS endpoint_id,
    count(DISTINCT id) AS num_articles,
    count(DISTINCT id) FILTER (place <= 10) AS num_within_cap,
    num_articles - num_within_cap AS num_lost
FROM copies
WHERE json_type(copy, 'endpoint_id') = 'VARCHAR'
GROUP BY 1
