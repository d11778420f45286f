WITH keys AS (SELECT dump_time, json_data, unnest(json_keys(json_data)) AS json_key FROM {{dumped_articles}})
SELECT
    json_key,
    CASE
        WHEN json_type(json_data -> json_key) = 'VARCHAR' THEN 'string'
        WHEN json_type(json_data -> json_key) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(json_type(json_data -> json_key))
    END AS json_type,
    count(*) AS num_documents,
    min(dump_time) AS first_dump,
    max(dump_time) AS last_dump,
    json_key IN (
        'doi', 'is_oa', 'oa_status', 'best_oa_location', 'first_oa_location', 'oa_locations', 'data_standard',
        'title', 'year', 'journal_is_oa', 'journal_is_in_doaj', 'journal_issns', 'journal_issn_l',
        'journal_name', 'publisher', 'published_date', 'updated', 'genre', 'z_authors'
    ) AS is_mapped
FROM keys
GROUP BY ALL
