SELECT
    'crossref_api_snapshot_2024-01-31T000000.jsonl.gz' AS export_name,
    regexp_replace(crossref_api_raw_new, '[\r\n]', ' ', 'g') AS line
FROM pub
WHERE regexp_matches(crossref_api_raw_new, '[^[:space:]]')
