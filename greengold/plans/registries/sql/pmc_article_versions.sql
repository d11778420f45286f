WITH articles AS (
    SELECT id, try_cast(response_jsonb AS JSON) -> '$.oa_status' AS status FROM pub
),
copies AS (
    SELECT
        id,
        pmcid,
        bool_or(release_date IS NOT DISTINCT FROM 'live') AS is_live,
        any_value(CASE WHEN json_type(status) = 'VARCHAR' THEN status ->> '$' END) AS oa_status
    FROM articles JOIN {{load_pmc_lookup}} ON doi = lower(id)
    WHERE pmcid IS NOT NULL
    GROUP BY id, pmcid
)
SELECT
    id,
    pmcid,
    is_live,
    CASE WHEN pmcid IN {{load_pmc_published_versions}} THEN 'publishedVersion' ELSE 'acceptedVersion' END AS version,
    oa_status,
    is_live AND oa_status IS NOT DISTINCT FROM 'closed' AS missed
FROM copies
