SELECT TIMESTAMP '2024-01-31' AS time, report_group AS publisher, oa_status, count(*) AS num_articles
FROM {{articles_with_report_group}}
WHERE report_group IS NOT NULL AND oa_status IS NOT NULL
GROUP BY ALL
