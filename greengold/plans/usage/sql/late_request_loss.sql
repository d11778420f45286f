WITH requests AS (
    SELECT day, greatest(day + 2, delivered_at::DATE + (delivered_at::TIME > TIME '00:00:00')::INTEGER) AS run
    FROM {{delivered_requests}}
),
flagged AS (SELECT *, min(run) OVER (PARTITION BY day) AS loaded_on FROM requests)
SELECT
    day, loaded_on, max(run) AS complete_on, count(*) AS requests, count(*) FILTER (run > loaded_on) AS missed_requests
FROM flagged
GROUP BY ALL
