WITH kept AS (
    SELECT doi, updated, [item FOR item IN (json_data -> '$.z_authors[*]')[:10] IF json_type(item) != 'NULL'] AS people
    FROM {{dumped_articles}}
),
authors AS (SELECT doi, updated, generate_subscripts(people, 1) - 1 AS pos, unnest(people) AS author FROM kept),
scalars AS (
    SELECT *, map_from_entries([
        (key, author ->> key) FOR key IN json_keys(author) IF json_type(author -> key) NOT IN ('ARRAY', 'OBJECT')
    ]) AS text
    FROM authors
)
SELECT
    doi,
    updated AS article_updated,
    pos::INTEGER AS pos,
    text['given'] AS given,
    text['family'] AS family,
    text['ORCID'] AS orcid,
    MAP {'true': true, 'false': false}[lower(text['authenticated-orcid'])] AS authenticated_orcid
FROM scalars
