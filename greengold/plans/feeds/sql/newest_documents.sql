-- Each DOI's newest article in a relation "lines" of dump_time and line, which the surrounding statement defines.
SELECT doi, oa_status, best_url
FROM {{typed_articles}}
WHERE doi IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY doi ORDER BY updated DESC NULLS LAST, json_data DESC) = 1
