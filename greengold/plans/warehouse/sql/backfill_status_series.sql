SELECT coalesce(oa_status, 'null') AS status, time, count(*) AS num_articles
FROM generate_series(TIMESTAMP '2022-01-01', TIMESTAMP '2024-01-31', INTERVAL 1 DAY) AS midnights(time)
JOIN {{oa_status_periods}} ON valid_from <= time AND time < coalesce(valid_to, 'infinity')
GROUP BY ALL
