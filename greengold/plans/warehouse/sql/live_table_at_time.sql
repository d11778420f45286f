SELECT
    doi, updated, record.is_oa, record.oa_status, record.year, record.journal_issn_l, record.journal_is_oa,
    record.best_oa_location.url AS best_url, record.json_data
FROM {{article_versions}}
WHERE updated <= TIMESTAMP '2024-01-01'
QUALIFY updated = max(updated) OVER (PARTITION BY doi)
