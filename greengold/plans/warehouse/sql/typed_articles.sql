-- The articles in a relation "lines" of dump_time and line, which the surrounding statement defines.
WITH objects AS (
    SELECT dump_time, line, try_cast(line AS JSON) AS doc
    FROM lines
    WHERE json_type(try_cast(line AS JSON)) = 'OBJECT'
),
scalars AS (
    SELECT *, map_from_entries([
        (key, doc ->> key) FOR key IN json_keys(doc) IF json_type(doc -> key) NOT IN ('ARRAY', 'OBJECT')
    ]) AS text
    FROM objects
)
SELECT
    text['doi'] AS doi,
    'https://doi.org/' || text['doi'] AS doi_url,
    MAP {'true': true, 'false': false}[lower(text['is_oa'])] AS is_oa,
    text['oa_status'] AS oa_status,
    if(json_type(doc, '$.best_oa_location.url') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.best_oa_location.url')
        AS best_url,
    if(json_type(doc, '$.first_oa_location.url') IN ('ARRAY', 'OBJECT'), NULL, doc ->> '$.first_oa_location.url')
        AS first_url,
    len([1 FOR item IN (doc -> '$.oa_locations[*]')[:10] IF json_type(item) != 'NULL'])::INTEGER AS num_locations,
    try_cast(regexp_extract(text['data_standard'], '^[+-]?\d+$') AS BIGINT) AS data_standard,
    text['title'] AS title,
    text['year'] AS year,
    MAP {'true': true, 'false': false}[lower(text['journal_is_oa'])] AS journal_is_oa,
    MAP {'true': true, 'false': false}[lower(text['journal_is_in_doaj'])] AS journal_is_in_doaj,
    text['journal_issns'] AS journal_issns,
    text['journal_issn_l'] AS journal_issn_l,
    text['journal_name'] AS journal_name,
    text['publisher'] AS publisher,
    try_cast(regexp_extract(text['published_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS published_date,
    try_cast(
        regexp_extract(text['updated'], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
    ) AS updated,
    text['genre'] AS genre,
    len([1 FOR item IN (doc -> '$.z_authors[*]')[:10] IF json_type(item) != 'NULL'])::INTEGER AS num_authors,
    line AS json_data,
    dump_time
FROM scalars
