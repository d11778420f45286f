WITH numbered AS (
    SELECT
        doi, updated, record.oa_status,
        row_number() OVER (PARTITION BY doi ORDER BY updated)
            - row_number() OVER (PARTITION BY doi, record.oa_status ORDER BY updated) AS run
    FROM {{article_versions}}
),
runs AS (
    SELECT doi, oa_status, min(updated) AS valid_from, count(*) AS num_versions
    FROM numbered
    GROUP BY doi, oa_status, run
)
SELECT
    doi, valid_from, lead(valid_from) OVER (PARTITION BY doi ORDER BY valid_from) AS valid_to, oa_status, num_versions
FROM runs
