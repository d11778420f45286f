SELECT TIMESTAMP '2024-01-31' AS time, oa_status_before, oa_status_after, count(id) AS num_dois
FROM (
    SELECT DISTINCT * EXCLUDE (refresh_time)
    FROM pub_refresh_result
    WHERE refresh_time >= TIMESTAMP '2024-01-30 16:00:00'
)
WHERE oa_status_before || oa_status_after IS NOT NULL
GROUP BY ALL
