SELECT *
FROM api_history
WHERE doi IS NOT NULL AND updated IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doi, updated ORDER BY record.json_data DESC NULLS LAST) = 1
