WITH latest AS (
    SELECT doi, record, updated > TIMESTAMP '2024-01-31' - INTERVAL 7 DAY AS in_week
    FROM {{article_versions}}
    WHERE updated <= TIMESTAMP '2024-01-31'
    QUALIFY updated = max(updated) OVER (PARTITION BY doi, in_week)
),
compared AS (
    SELECT earlier.record AS a, recent.record AS b
    FROM latest recent JOIN latest earlier USING (doi)
    WHERE recent.in_week AND NOT earlier.in_week
)
SELECT
    TIMESTAMP '2024-01-31' AS time,
    (SELECT count(*) FROM latest WHERE in_week) AS num_changed,
    (SELECT count(*) FROM latest WHERE in_week) - count(*) AS num_new_dois,
    count(*) FILTER (b.is_oa AND a.is_oa IS NOT TRUE) AS num_became_oa,
    count(*) FILTER (a.is_oa AND b.is_oa IS NOT TRUE) AS num_became_closed,
    count(*) FILTER (a.oa_status IS DISTINCT FROM b.oa_status) AS num_changed_oa_status,
    count(*) FILTER (a.best_oa_location.url IS DISTINCT FROM b.best_oa_location.url) AS num_changed_best_url,
    count(*) FILTER (a.oa_locations IS DISTINCT FROM b.oa_locations) AS num_changed_oa_locations,
    count(*) FILTER (a.title IS DISTINCT FROM b.title) AS num_changed_title,
    count(*) FILTER (a.genre IS DISTINCT FROM b.genre) AS num_changed_genre,
    count(*) FILTER (a.publisher IS DISTINCT FROM b.publisher) AS num_changed_publisher,
    count(*) FILTER (a.journal_name IS DISTINCT FROM b.journal_name) AS num_changed_journal_name,
    count(*) FILTER (a.z_authors IS DISTINCT FROM b.z_authors) AS num_changed_authors,
    count(*) FILTER (a.journal_issns IS DISTINCT FROM b.journal_issns) AS num_changed_journal_issns,
    count(*) FILTER (a.journal_issn_l IS DISTINCT FROM b.journal_issn_l) AS num_changed_journal_issn_l,
    count(*) FILTER (a.published_date IS DISTINCT FROM b.published_date) AS num_changed_published_date
FROM compared
