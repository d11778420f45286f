WITH articles AS {{dumped_articles}},
lists AS (
    SELECT doi, updated, 'best' AS role, [json_data -> '$.best_oa_location'] AS copies FROM articles
    UNION ALL
    SELECT doi, updated, 'first', [json_data -> '$.first_oa_location'] FROM articles
    UNION ALL
    SELECT doi, updated, 'listed', (json_data -> '$.oa_locations[*]')[:10] FROM articles
),
kept AS (SELECT * REPLACE ([item FOR item IN copies IF json_type(item) != 'NULL'] AS copies) FROM lists),
copies AS (SELECT doi, updated, role, generate_subscripts(copies, 1) - 1 AS pos, unnest(copies) AS copy FROM kept),
scalars AS (
    SELECT *, map_from_entries([
        (key, copy ->> key) FOR key IN json_keys(copy) IF json_type(copy -> key) NOT IN ('ARRAY', 'OBJECT')
    ]) AS text
    FROM copies
)
SELECT
    doi,
    scalars.updated AS article_updated,
    role,
    pos::INTEGER AS pos,
    try_cast(
        regexp_extract(text['updated'], '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
    ) AS updated,
    text['url'] AS url,
    text['url_for_pdf'] AS url_for_pdf,
    text['url_for_landing_page'] AS url_for_landing_page,
    text['evidence'] AS evidence,
    text['license'] AS license,
    text['version'] AS version,
    text['host_type'] AS host_type,
    MAP {'true': true, 'false': false}[lower(text['is_best'])] AS is_best,
    text['pmh_id'] AS pmh_id,
    text['endpoint_id'] AS endpoint_id,
    try_cast(regexp_extract(text['oa_date'], '^\d{4}-\d\d-\d\d$') AS DATE) AS oa_date
FROM scalars
