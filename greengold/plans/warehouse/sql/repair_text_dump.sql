SELECT dump_time, replace(data, '\\', '\') AS line
FROM api_changes
WHERE regexp_matches(data, '[^[:space:]]')
