WITH feed AS (
    WITH lines AS (SELECT NULL AS dump_time, line FROM {{export_weekly_changefile}}) FROM {{newest_documents}}
),
snapshot AS (WITH lines AS (SELECT NULL AS dump_time, line FROM {{export_full_snapshot}}) FROM {{newest_documents}}),
mirror AS (
    SELECT *, true AS in_feed FROM feed
    UNION ALL
    SELECT doi, record.oa_status, record.best_oa_location.url, false
    FROM {{article_versions}} ANTI JOIN feed USING (doi)
    WHERE updated <= TIMESTAMP '2024-01-24'
    QUALIFY updated = max(updated) OVER (PARTITION BY doi)
)
SELECT
    coalesce(mirror.doi, snapshot.doi) AS doi,
    in_feed IS TRUE AS in_feed,
    mirror.oa_status AS mirror_status,
    snapshot.oa_status AS snapshot_status,
    CASE
        WHEN mirror.doi IS NULL THEN 'missing'
        WHEN snapshot.doi IS NULL THEN 'extra'
        WHEN mirror.oa_status IS DISTINCT FROM snapshot.oa_status THEN 'differs'
        WHEN mirror.best_url IS DISTINCT FROM snapshot.best_url THEN 'differs'
        ELSE 'same'
    END AS outcome
FROM mirror FULL JOIN snapshot ON mirror.doi = snapshot.doi
