SELECT date_trunc('month', day)::DATE AS month, issn_l, count(*) AS requests
FROM {{requests_with_journal}}
GROUP BY ALL
