-- Each record of the saved CSV bodies, as lists of its fields and of its file's headers.
WITH bodies AS (
    SELECT download_id, feed, regexp_extract_all(body, '(?:"[^"]*"|[^"\r\n])+') AS records
    FROM saved_downloads
    WHERE feed IN ('journal_directory', 'pmc_ids')
),
records AS (SELECT download_id, feed, generate_subscripts(records, 1) AS place, unnest(records) AS record FROM bodies),
split AS (
    SELECT *, [
        nullif(CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END, '')
        FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1)
    ] AS fields
    FROM records
)
SELECT feed, fields, first(fields) OVER (PARTITION BY download_id ORDER BY place) AS header
FROM split
QUALIFY place > 1
