WITH copies AS (SELECT journal_issn_l AS issn_l, doi, unnest(oa_locations).endpoint_id AS endpoint_id FROM api_live)
SELECT issn_l, endpoint_id, count(DISTINCT doi) AS num_articles
FROM copies
WHERE issn_l IS NOT NULL AND endpoint_id IS NOT NULL
GROUP BY ALL
