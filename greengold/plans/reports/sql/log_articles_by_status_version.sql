SELECT
    TIMESTAMP '2024-01-31' AS time,
    coalesce(oa_status, 'null') AS oa_status,
    coalesce(best_oa_location.version, 'null') AS version,
    count(*) AS num_articles
FROM api_live
GROUP BY ALL
