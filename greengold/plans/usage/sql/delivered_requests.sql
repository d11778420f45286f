SELECT
    day,
    try_strptime(regexp_extract(line, '^\d+[ \t]+(\d{4}-\d\d-\d\d \d\d:\d\d:\d\d)', 1), '%Y-%m-%d %H:%M:%S') AS time,
    regexp_extract_all(line, '"doi": "([^"]*)"', 1)[-1] AS doi,
    delivered_at
FROM {{archived_lines}}
WHERE contains(line, 'logthis:')
    AND contains(line, '"email": "extension@client.example"')
    AND time IS NOT NULL
    AND doi IS NOT NULL
