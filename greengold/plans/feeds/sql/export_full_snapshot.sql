SELECT 'snapshot_2024-01-31T000000.jsonl.gz' AS export_name, regexp_replace(response_jsonb, '[\r\n]', ' ', 'g') AS line
FROM pub
WHERE json_type(try_cast(response_jsonb AS JSON), '$.oa_status') != 'NULL'
