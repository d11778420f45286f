WITH articles AS (SELECT dump_time, json_data::JSON AS doc FROM {{dumped_articles}}),
objects(dump_time, prefix, kind, object) AS (
    SELECT dump_time, '', 'article', doc FROM articles
    UNION ALL
    SELECT dump_time, 'best_oa_location.', 'location', doc -> '$.best_oa_location' FROM articles
    UNION ALL
    SELECT dump_time, 'first_oa_location.', 'location', doc -> '$.first_oa_location' FROM articles
    UNION ALL
    SELECT dump_time, 'oa_locations.', 'location', unnest((doc -> '$.oa_locations[*]')[:10]) FROM articles
    UNION ALL
    SELECT dump_time, 'z_authors.', 'author', unnest((doc -> '$.z_authors[*]')[:10]) FROM articles
),
typed_keys(kind, key, type) AS (
    VALUES
        ('article', 'is_oa', 'flag'),
        ('article', 'data_standard', 'number'),
        ('article', 'journal_is_oa', 'flag'),
        ('article', 'journal_is_in_doaj', 'flag'),
        ('article', 'published_date', 'day'),
        ('article', 'updated', 'time'),
        ('location', 'updated', 'time'),
        ('location', 'is_best', 'flag'),
        ('location', 'oa_date', 'day'),
        ('author', 'authenticated-orcid', 'flag')
),
scalars AS (
    SELECT dump_time, prefix || replace(key, '-', '_') AS field, type, object ->> key AS value
    FROM objects JOIN typed_keys USING (kind)
    WHERE json_type(object -> key) NOT IN ('NULL', 'ARRAY', 'OBJECT')
)
SELECT field, count(*) AS num_values, min(value) AS example, min(dump_time) AS first_dump, max(dump_time) AS last_dump
FROM scalars
WHERE CASE type
    WHEN 'flag' THEN lower(value) NOT IN ('true', 'false')
    WHEN 'number' THEN try_cast(regexp_extract(value, '^[+-]?\d+$') AS BIGINT) IS NULL
    WHEN 'day' THEN try_cast(regexp_extract(value, '^\d{4}-\d\d-\d\d$') AS DATE) IS NULL
    ELSE try_cast(
        regexp_extract(value, '^\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?$') AS TIMESTAMP
    ) IS NULL
END
GROUP BY field
