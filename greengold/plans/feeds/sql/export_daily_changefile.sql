SELECT
    'changed_dois_with_versions_2024-01-31T000000.jsonl.gz' AS export_name,
    regexp_replace(response_jsonb, '[\r\n]', ' ', 'g') AS line
FROM {{unexported_changes}}
WHERE last_changed_date BETWEEN TIMESTAMP '2024-01-29' AND TIMESTAMP '2024-01-31'
    AND regexp_matches(response_jsonb, '[^[:space:]]')
