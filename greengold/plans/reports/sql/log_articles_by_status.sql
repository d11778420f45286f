SELECT coalesce(oa_status, 'null') AS status, TIMESTAMP '2024-01-31' AS time, count(*) AS num_articles
FROM api_live
GROUP BY ALL
